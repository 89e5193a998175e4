-- Branch and dealer IDs with their most recent name and number of names.
WITH r AS (
  SELECT * FROM car_sales_staging WHERE regexp_full_match(Date_ID, 'DT[0-9]{5}')
), b AS (
  SELECT Branch_ID, BranchName,
         row_number() OVER (PARTITION BY Branch_ID ORDER BY Date_ID DESC, BranchName DESC NULLS LAST) AS rn,
         count(DISTINCT BranchName) OVER (PARTITION BY Branch_ID) AS n
  FROM r WHERE Branch_ID IS NOT NULL
), d AS (
  SELECT Dealer_ID, DealerName,
         row_number() OVER (PARTITION BY Dealer_ID ORDER BY Date_ID DESC, DealerName DESC NULLS LAST) AS rn,
         count(DISTINCT DealerName) OVER (PARTITION BY Dealer_ID) AS n
  FROM r WHERE Dealer_ID IS NOT NULL
)
SELECT 'branch' AS dimension, Branch_ID AS natural_key, BranchName AS name, n AS n_names FROM b WHERE rn = 1
UNION ALL
SELECT 'dealer', Dealer_ID, DealerName, n FROM d WHERE rn = 1

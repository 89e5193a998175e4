-- Branch and dealer IDs with several names in the gold window, and the latest one.
WITH bounds AS (
  SELECT (SELECT max(last_value) FROM load_watermarks WHERE stage = 'gold') AS lo,
         (SELECT max(Date_ID) FROM car_sales_staging WHERE regexp_full_match(Date_ID, 'DT[0-9]{5}')) AS hi
), w AS (
  SELECT s.* FROM car_sales_staging s, bounds
  WHERE regexp_full_match(s.Date_ID, 'DT[0-9]{5}') AND (bounds.lo IS NULL OR s.Date_ID > bounds.lo) AND s.Date_ID <= bounds.hi
),
n_branch AS (
  SELECT Branch_ID, list_sort(list(DISTINCT BranchName) FILTER (WHERE BranchName IS NOT NULL)) AS names
  FROM w WHERE Branch_ID IS NOT NULL GROUP BY Branch_ID HAVING count(DISTINCT BranchName) >= 2
), c_branch AS (
  SELECT Branch_ID, BranchName FROM (
    SELECT Branch_ID, BranchName, row_number() OVER (PARTITION BY Branch_ID ORDER BY Date_ID DESC, BranchName DESC NULLS LAST) AS rn
    FROM w WHERE Branch_ID IS NOT NULL) WHERE rn = 1
),
n_dealer AS (
  SELECT Dealer_ID, list_sort(list(DISTINCT DealerName) FILTER (WHERE DealerName IS NOT NULL)) AS names
  FROM w WHERE Dealer_ID IS NOT NULL GROUP BY Dealer_ID HAVING count(DISTINCT DealerName) >= 2
), c_dealer AS (
  SELECT Dealer_ID, DealerName FROM (
    SELECT Dealer_ID, DealerName, row_number() OVER (PARTITION BY Dealer_ID ORDER BY Date_ID DESC, DealerName DESC NULLS LAST) AS rn
    FROM w WHERE Dealer_ID IS NOT NULL) WHERE rn = 1
)
SELECT 'branch' AS dimension, n.Branch_ID AS natural_key, n.names, c.BranchName AS chosen FROM n_branch n JOIN c_branch c ON c.Branch_ID = n.Branch_ID
UNION ALL
SELECT 'dealer' AS dimension, n.Dealer_ID AS natural_key, n.names, c.DealerName AS chosen FROM n_dealer n JOIN c_dealer c ON c.Dealer_ID = n.Dealer_ID

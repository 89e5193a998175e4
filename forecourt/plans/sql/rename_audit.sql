-- Stored members whose name the next type 1 load overwrites.
WITH bounds AS (
  SELECT (SELECT max(last_value) FROM load_watermarks WHERE stage = 'gold') AS lo,
         (SELECT max(Date_ID) FROM car_sales_staging WHERE regexp_full_match(Date_ID, 'DT[0-9]{5}')) AS hi
), w AS (
  SELECT s.* FROM car_sales_staging s, bounds
  WHERE regexp_full_match(s.Date_ID, 'DT[0-9]{5}') AND (bounds.lo IS NULL OR s.Date_ID > bounds.lo) AND s.Date_ID <= bounds.hi
),
c_branch AS (
  SELECT Branch_ID, BranchName FROM (
    SELECT Branch_ID, BranchName, row_number() OVER (PARTITION BY Branch_ID ORDER BY Date_ID DESC, BranchName DESC NULLS LAST) AS rn
    FROM w WHERE Branch_ID IS NOT NULL) WHERE rn = 1
),
c_dealer AS (
  SELECT Dealer_ID, DealerName FROM (
    SELECT Dealer_ID, DealerName, row_number() OVER (PARTITION BY Dealer_ID ORDER BY Date_ID DESC, DealerName DESC NULLS LAST) AS rn
    FROM w WHERE Dealer_ID IS NOT NULL) WHERE rn = 1
)
SELECT 'branch' AS dimension, d.Branch_ID AS natural_key, d.dim_branch_key AS dim_key, d.BranchName AS old_name, c.BranchName AS new_name
FROM gold_dim_branch d JOIN c_branch c ON c.Branch_ID = d.Branch_ID
WHERE d.BranchName IS DISTINCT FROM c.BranchName
UNION ALL
SELECT 'dealer' AS dimension, d.Dealer_ID AS natural_key, d.dim_dealer_key AS dim_key, d.DealerName AS old_name, c.DealerName AS new_name
FROM gold_dim_dealer d JOIN c_dealer c ON c.Dealer_ID = d.Dealer_ID
WHERE d.DealerName IS DISTINCT FROM c.DealerName

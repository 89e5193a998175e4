-- The branch dimension after a type 1 upsert from the gold window.
WITH bounds AS (
  SELECT (SELECT max(last_value) FROM load_watermarks WHERE stage = 'gold') AS lo,
         (SELECT max(Date_ID) FROM car_sales_staging WHERE regexp_full_match(Date_ID, 'DT[0-9]{5}')) AS hi
), w AS (
  SELECT s.* FROM car_sales_staging s, bounds
  WHERE regexp_full_match(s.Date_ID, 'DT[0-9]{5}') AND (bounds.lo IS NULL OR s.Date_ID > bounds.lo) AND s.Date_ID <= bounds.hi
),
i_branch AS (
  SELECT Branch_ID, BranchName FROM (
    SELECT Branch_ID, BranchName, row_number() OVER (PARTITION BY Branch_ID ORDER BY Date_ID DESC, BranchName DESC NULLS LAST) AS rn
    FROM w WHERE Branch_ID IS NOT NULL) WHERE rn = 1
),
u_branch AS (
  SELECT d.Branch_ID, CASE WHEN i.Branch_ID IS NOT NULL THEN i.BranchName ELSE d.BranchName END AS BranchName, d.dim_branch_key FROM gold_dim_branch d LEFT JOIN i_branch i ON i.Branch_ID = d.Branch_ID
  UNION ALL
  SELECT i.Branch_ID, i.BranchName, CAST((SELECT coalesce(max(dim_branch_key), 0) FROM gold_dim_branch) + row_number() OVER (ORDER BY i.Branch_ID) AS BIGINT) AS dim_branch_key FROM i_branch i WHERE NOT EXISTS (SELECT 1 FROM gold_dim_branch d WHERE d.Branch_ID = i.Branch_ID)
)
SELECT * FROM u_branch

-- The fact after merging the gold window on its four keys, dimensions upserted first.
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
),
i_dealer AS (
  SELECT Dealer_ID, DealerName FROM (
    SELECT Dealer_ID, DealerName, row_number() OVER (PARTITION BY Dealer_ID ORDER BY Date_ID DESC, DealerName DESC NULLS LAST) AS rn
    FROM w WHERE Dealer_ID IS NOT NULL) WHERE rn = 1
),
u_dealer AS (
  SELECT d.Dealer_ID, CASE WHEN i.Dealer_ID IS NOT NULL THEN i.DealerName ELSE d.DealerName END AS DealerName, d.dim_dealer_key FROM gold_dim_dealer d LEFT JOIN i_dealer i ON i.Dealer_ID = d.Dealer_ID
  UNION ALL
  SELECT i.Dealer_ID, i.DealerName, CAST((SELECT coalesce(max(dim_dealer_key), 0) FROM gold_dim_dealer) + row_number() OVER (ORDER BY i.Dealer_ID) AS BIGINT) AS dim_dealer_key FROM i_dealer i WHERE NOT EXISTS (SELECT 1 FROM gold_dim_dealer d WHERE d.Dealer_ID = i.Dealer_ID)
),
i_model AS (SELECT DISTINCT Model_ID, split_part(Model_ID, '-', 1) AS model_category FROM w WHERE Model_ID IS NOT NULL),
u_model AS (
  SELECT d.Model_ID, CASE WHEN i.Model_ID IS NOT NULL THEN i.model_category ELSE d.model_category END AS model_category, d.dim_model_key FROM gold_dim_model d LEFT JOIN i_model i ON i.Model_ID = d.Model_ID
  UNION ALL
  SELECT i.Model_ID, i.model_category, CAST((SELECT coalesce(max(dim_model_key), 0) FROM gold_dim_model) + row_number() OVER (ORDER BY i.Model_ID) AS BIGINT) AS dim_model_key FROM i_model i WHERE NOT EXISTS (SELECT 1 FROM gold_dim_model d WHERE d.Model_ID = i.Model_ID)
),
i_date AS (SELECT DISTINCT Date_ID FROM w WHERE Date_ID IS NOT NULL),
u_date AS (
  SELECT d.Date_ID, d.dim_date_key FROM gold_dim_date d
  UNION ALL
  SELECT i.Date_ID, CAST((SELECT coalesce(max(dim_date_key), 0) FROM gold_dim_date) + row_number() OVER (ORDER BY i.Date_ID) AS BIGINT) AS dim_date_key FROM i_date i WHERE NOT EXISTS (SELECT 1 FROM gold_dim_date d WHERE d.Date_ID = i.Date_ID)
),
bf AS (
  SELECT w.Revenue, w.Units_Sold,
         CASE WHEN w.Units_Sold = 0 THEN NULL ELSE CAST(w.Revenue AS DOUBLE) / CAST(w.Units_Sold AS DOUBLE) END AS RevPerUnit,
         k_branch.dim_branch_key, k_dealer.dim_dealer_key, k_date.dim_date_key, k_model.dim_model_key
  FROM w
  LEFT JOIN (SELECT Branch_ID, min(dim_branch_key) AS dim_branch_key FROM u_branch WHERE Branch_ID IS NOT NULL GROUP BY Branch_ID) k_branch ON k_branch.Branch_ID = w.Branch_ID
  LEFT JOIN (SELECT Dealer_ID, min(dim_dealer_key) AS dim_dealer_key FROM u_dealer WHERE Dealer_ID IS NOT NULL GROUP BY Dealer_ID) k_dealer ON k_dealer.Dealer_ID = w.Dealer_ID
  LEFT JOIN (SELECT Model_ID, min(dim_model_key) AS dim_model_key FROM u_model WHERE Model_ID IS NOT NULL GROUP BY Model_ID) k_model ON k_model.Model_ID = w.Model_ID
  LEFT JOIN (SELECT Date_ID, min(dim_date_key) AS dim_date_key FROM u_date WHERE Date_ID IS NOT NULL GROUP BY Date_ID) k_date ON k_date.Date_ID = w.Date_ID
),
merged AS (
  SELECT s.Revenue, s.Units_Sold, s.RevPerUnit, s.dim_branch_key, s.dim_dealer_key, s.dim_date_key, s.dim_model_key
  FROM gold_fact_sales s WHERE NOT EXISTS (SELECT 1 FROM bf b WHERE b.dim_branch_key IS NOT DISTINCT FROM s.dim_branch_key AND b.dim_dealer_key IS NOT DISTINCT FROM s.dim_dealer_key AND b.dim_date_key IS NOT DISTINCT FROM s.dim_date_key AND b.dim_model_key IS NOT DISTINCT FROM s.dim_model_key)
  UNION ALL
  SELECT b.Revenue, b.Units_Sold, b.RevPerUnit, s.dim_branch_key, s.dim_dealer_key, s.dim_date_key, s.dim_model_key
  FROM gold_fact_sales s JOIN bf b ON b.dim_branch_key IS NOT DISTINCT FROM s.dim_branch_key AND b.dim_dealer_key IS NOT DISTINCT FROM s.dim_dealer_key AND b.dim_date_key IS NOT DISTINCT FROM s.dim_date_key AND b.dim_model_key IS NOT DISTINCT FROM s.dim_model_key
  UNION ALL
  SELECT b.* FROM bf b WHERE NOT EXISTS (SELECT 1 FROM gold_fact_sales s WHERE b.dim_branch_key IS NOT DISTINCT FROM s.dim_branch_key AND b.dim_dealer_key IS NOT DISTINCT FROM s.dim_dealer_key AND b.dim_date_key IS NOT DISTINCT FROM s.dim_date_key AND b.dim_model_key IS NOT DISTINCT FROM s.dim_model_key)
)
SELECT * FROM merged

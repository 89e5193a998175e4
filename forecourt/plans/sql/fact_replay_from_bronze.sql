-- The fact after the dates that bronze holds, up to the gold mark, were replayed from it.
WITH r AS (
  SELECT coalesce((SELECT min(batch_id) FROM bronze_sales), '') AS low,
         coalesce((SELECT max(last_value) FROM load_watermarks WHERE stage = 'gold'), 'DU') AS high
), w AS (
  SELECT b.* FROM bronze_sales b, r WHERE regexp_full_match(Date_ID, 'DT[0-9]{5}') AND Date_ID > low AND Date_ID <= high
),
k_branch AS (
  SELECT Branch_ID, min(dim_branch_key) AS dim_branch_key FROM gold_dim_branch WHERE Branch_ID IS NOT NULL GROUP BY Branch_ID
  UNION ALL
  SELECT Branch_ID, (SELECT coalesce(max(dim_branch_key), 0) FROM gold_dim_branch) + row_number() OVER (ORDER BY Branch_ID)
  FROM (SELECT DISTINCT Branch_ID FROM w WHERE Branch_ID IS NOT NULL AND Branch_ID NOT IN (SELECT Branch_ID FROM gold_dim_branch WHERE Branch_ID IS NOT NULL))
),
k_dealer AS (
  SELECT Dealer_ID, min(dim_dealer_key) AS dim_dealer_key FROM gold_dim_dealer WHERE Dealer_ID IS NOT NULL GROUP BY Dealer_ID
  UNION ALL
  SELECT Dealer_ID, (SELECT coalesce(max(dim_dealer_key), 0) FROM gold_dim_dealer) + row_number() OVER (ORDER BY Dealer_ID)
  FROM (SELECT DISTINCT Dealer_ID FROM w WHERE Dealer_ID IS NOT NULL AND Dealer_ID NOT IN (SELECT Dealer_ID FROM gold_dim_dealer WHERE Dealer_ID IS NOT NULL))
),
k_date AS (
  SELECT Date_ID, min(dim_date_key) AS dim_date_key FROM gold_dim_date WHERE Date_ID IS NOT NULL GROUP BY Date_ID
  UNION ALL
  SELECT Date_ID, (SELECT coalesce(max(dim_date_key), 0) FROM gold_dim_date) + row_number() OVER (ORDER BY Date_ID)
  FROM (SELECT DISTINCT Date_ID FROM w WHERE Date_ID IS NOT NULL AND Date_ID NOT IN (SELECT Date_ID FROM gold_dim_date WHERE Date_ID IS NOT NULL))
),
k_model AS (
  SELECT Model_ID, min(dim_model_key) AS dim_model_key FROM gold_dim_model WHERE Model_ID IS NOT NULL GROUP BY Model_ID
  UNION ALL
  SELECT Model_ID, (SELECT coalesce(max(dim_model_key), 0) FROM gold_dim_model) + row_number() OVER (ORDER BY Model_ID)
  FROM (SELECT DISTINCT Model_ID FROM w WHERE Model_ID IS NOT NULL AND Model_ID NOT IN (SELECT Model_ID FROM gold_dim_model WHERE Model_ID IS NOT NULL))
)
SELECT * FROM gold_fact_sales f
WHERE NOT EXISTS (
  SELECT 1 FROM gold_dim_date d, r
  WHERE d.dim_date_key = f.dim_date_key AND regexp_full_match(d.Date_ID, 'DT[0-9]{5}') AND d.Date_ID > low AND d.Date_ID <= high
)
UNION ALL
SELECT Revenue, Units_Sold, CASE WHEN Units_Sold <> 0 THEN Revenue::DOUBLE / Units_Sold END, dim_branch_key, dim_dealer_key, dim_date_key, dim_model_key
FROM w LEFT JOIN k_branch USING (Branch_ID) LEFT JOIN k_dealer USING (Dealer_ID) LEFT JOIN k_date USING (Date_ID) LEFT JOIN k_model USING (Model_ID)

-- The model dimension after a type 1 upsert from the gold window.
WITH bounds AS (
  SELECT (SELECT max(last_value) FROM load_watermarks WHERE stage = 'gold') AS lo,
         (SELECT max(Date_ID) FROM car_sales_staging WHERE regexp_full_match(Date_ID, 'DT[0-9]{5}')) AS hi
), w AS (
  SELECT s.* FROM car_sales_staging s, bounds
  WHERE regexp_full_match(s.Date_ID, 'DT[0-9]{5}') AND (bounds.lo IS NULL OR s.Date_ID > bounds.lo) AND s.Date_ID <= bounds.hi
),
i_model AS (SELECT DISTINCT Model_ID, split_part(Model_ID, '-', 1) AS model_category FROM w WHERE Model_ID IS NOT NULL),
u_model AS (
  SELECT d.Model_ID, CASE WHEN i.Model_ID IS NOT NULL THEN i.model_category ELSE d.model_category END AS model_category, d.dim_model_key FROM gold_dim_model d LEFT JOIN i_model i ON i.Model_ID = d.Model_ID
  UNION ALL
  SELECT i.Model_ID, i.model_category, CAST((SELECT coalesce(max(dim_model_key), 0) FROM gold_dim_model) + row_number() OVER (ORDER BY i.Model_ID) AS BIGINT) AS dim_model_key FROM i_model i WHERE NOT EXISTS (SELECT 1 FROM gold_dim_model d WHERE d.Model_ID = i.Model_ID)
)
SELECT * FROM u_model

-- Staged model codes without a hyphen, with the longest known category that they start with.
WITH c AS (
  SELECT Model_ID, count(*) AS n_rows FROM car_sales_staging WHERE NOT contains(Model_ID, '-') GROUP BY Model_ID
), k AS (
  SELECT DISTINCT model_category FROM gold_dim_model WHERE contains(Model_ID, '-') AND model_category <> ''
), f AS (
  SELECT Model_ID, n_rows, model_category, row_number() OVER (PARTITION BY Model_ID ORDER BY length(model_category) DESC, model_category) AS rn
  FROM c LEFT JOIN k ON starts_with(lower(trim(Model_ID)), lower(model_category))
)
SELECT Model_ID, model_category, n_rows FROM f WHERE rn = 1

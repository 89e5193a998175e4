-- Each model code with its category and row count.
SELECT Model_ID, split_part(Model_ID, '-', 1) AS model_category, count(*) AS n_rows
FROM car_sales_staging WHERE Model_ID IS NOT NULL GROUP BY Model_ID

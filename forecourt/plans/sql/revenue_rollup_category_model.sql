-- Revenue per model, per model category and in total.
SELECT CAST(CASE grouping(model_category, Model_ID) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       model_category, Model_ID, count(*) AS n_sales, CAST(sum(Revenue) AS BIGINT) AS revenue
FROM (SELECT *, split_part(Model_ID, '-', 1) AS model_category FROM car_sales_staging)
GROUP BY ROLLUP (model_category, Model_ID)

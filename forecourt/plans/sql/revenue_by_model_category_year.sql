-- Revenue and units per model category (prefix before the first hyphen) and year.
SELECT split_part(Model_ID, '-', 1) AS model_category, Year, count(*) AS n_sales,
       CAST(sum(Revenue) AS BIGINT) AS revenue, CAST(sum(Units_Sold) AS BIGINT) AS units
FROM car_sales_staging
GROUP BY 1, 2

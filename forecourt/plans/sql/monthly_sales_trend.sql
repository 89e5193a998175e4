-- Monthly sales with the revenue change from the previous month present.
WITH m AS (
  SELECT Year, Month, count(*) AS n_sales,
         CAST(sum(Revenue) AS BIGINT) AS revenue, CAST(sum(Units_Sold) AS BIGINT) AS units
  FROM car_sales_staging
  WHERE Year IS NOT NULL AND Month IS NOT NULL
  GROUP BY Year, Month
)
SELECT Year, Month, n_sales, revenue, units,
       revenue - lag(revenue) OVER (ORDER BY Year, Month) AS revenue_change
FROM m

-- Sales, revenue and units per branch ID and year over every staged row.
SELECT Branch_ID, Year, count(*) AS n_sales,
       CAST(sum(Revenue) AS BIGINT) AS revenue, CAST(sum(Units_Sold) AS BIGINT) AS units
FROM car_sales_staging
GROUP BY Branch_ID, Year

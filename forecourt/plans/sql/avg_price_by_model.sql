-- Units, revenue and average price per car for each model.
SELECT Model_ID, CAST(sum(Units_Sold) AS BIGINT) AS units, CAST(sum(Revenue) AS BIGINT) AS revenue,
       CAST(sum(Revenue) AS DOUBLE) / CAST(sum(Units_Sold) AS DOUBLE) AS avg_price
FROM car_sales_staging
WHERE Model_ID IS NOT NULL AND Revenue IS NOT NULL AND Units_Sold IS NOT NULL AND Units_Sold > 0
GROUP BY Model_ID

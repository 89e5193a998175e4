-- Per model: least-squares slope through the origin of revenue on units.
SELECT Model_ID,
       CAST(sum(CAST(Revenue AS HUGEINT) * Units_Sold) AS DOUBLE) / CAST(sum(CAST(Units_Sold AS HUGEINT) * Units_Sold) AS DOUBLE) AS unit_price,
       count(*) AS n_rows
FROM car_sales_staging
WHERE Model_ID IS NOT NULL AND Revenue IS NOT NULL AND Units_Sold IS NOT NULL AND Units_Sold >= 1
GROUP BY Model_ID

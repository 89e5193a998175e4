-- Sales whose revenue is above twice or below half the model's fitted price times units.
WITH used AS (
  SELECT * FROM car_sales_staging
  WHERE Model_ID IS NOT NULL AND Revenue IS NOT NULL AND Units_Sold IS NOT NULL AND Units_Sold >= 1
), fit AS (
  SELECT Model_ID,
         CAST(sum(CAST(Revenue AS HUGEINT) * Units_Sold) AS DOUBLE) / CAST(sum(CAST(Units_Sold AS HUGEINT) * Units_Sold) AS DOUBLE) AS unit_price
  FROM used GROUP BY Model_ID
), scored AS (
  SELECT u.*, f.unit_price * CAST(u.Units_Sold AS DOUBLE) AS expected
  FROM used u JOIN fit f ON f.Model_ID = u.Model_ID
)
SELECT Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, Day, Month, Year,
       BranchName, DealerName, Product_Name, expected,
       CASE WHEN expected = 0 THEN NULL ELSE CAST(Revenue AS DOUBLE) / expected END AS ratio
FROM scored
WHERE CASE WHEN expected = 0 THEN NULL ELSE CAST(Revenue AS DOUBLE) / expected END > 2
   OR CASE WHEN expected = 0 THEN NULL ELSE CAST(Revenue AS DOUBLE) / expected END < 0.5

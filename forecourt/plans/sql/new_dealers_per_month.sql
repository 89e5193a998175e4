-- Dealers counted by the month of their first sale.
WITH r AS (
  SELECT Year, Month, row_number() OVER (PARTITION BY Dealer_ID ORDER BY Year, Month) AS rn
  FROM car_sales_staging
  WHERE Dealer_ID IS NOT NULL AND Year IS NOT NULL AND Month IS NOT NULL
)
SELECT Year, Month, count(*) AS n_new_dealers FROM r WHERE rn = 1 GROUP BY Year, Month

-- Staging rows per ID value that breaks its column's code format.
WITH v AS (
  SELECT 'Branch_ID' AS column_name, Branch_ID AS bad_value FROM car_sales_staging
  WHERE Branch_ID IS NOT NULL AND NOT regexp_full_match(Branch_ID, 'BR[0-9]{6}')
  UNION ALL
  SELECT 'Dealer_ID', Dealer_ID FROM car_sales_staging
  WHERE Dealer_ID IS NOT NULL AND NOT regexp_full_match(Dealer_ID, 'DLR[0-9]{7}')
  UNION ALL
  SELECT 'Model_ID', Model_ID FROM car_sales_staging
  WHERE Model_ID IS NOT NULL AND NOT regexp_full_match(Model_ID, '[^-]+-M[0-9]+')
  UNION ALL
  SELECT 'Date_ID', Date_ID FROM car_sales_staging
  WHERE Date_ID IS NOT NULL AND NOT regexp_full_match(Date_ID, 'DT[0-9]{5}')
)
SELECT column_name, bad_value, count(*) AS n_rows FROM v GROUP BY column_name, bad_value

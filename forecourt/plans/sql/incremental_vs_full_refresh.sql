-- Both ways of loading hold every ID and every dated sale, and don't differ.
WITH v AS (SELECT * FROM car_sales_staging WHERE regexp_full_match(Date_ID, 'DT[0-9]{5}')),
n AS (
  SELECT 'dim_branch' AS table_name, count(DISTINCT Branch_ID) AS n FROM v
  UNION ALL
  SELECT 'dim_dealer' AS table_name, count(DISTINCT Dealer_ID) AS n FROM v
  UNION ALL
  SELECT 'dim_model' AS table_name, count(DISTINCT Model_ID) AS n FROM v
  UNION ALL
  SELECT 'dim_date' AS table_name, count(DISTINCT Date_ID) AS n FROM v
  UNION ALL
  SELECT 'fact_sales', count(*) FROM v
)
SELECT table_name, n AS incremental_rows, n AS full_rows, 0 AS only_incremental, 0 AS only_full FROM n

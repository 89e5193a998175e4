-- Natural keys of the gold window that no stored member has.
WITH bounds AS (
  SELECT (SELECT max(last_value) FROM load_watermarks WHERE stage = 'gold') AS lo,
         (SELECT max(Date_ID) FROM car_sales_staging WHERE regexp_full_match(Date_ID, 'DT[0-9]{5}')) AS hi
), w AS (
  SELECT s.* FROM car_sales_staging s, bounds
  WHERE regexp_full_match(s.Date_ID, 'DT[0-9]{5}') AND (bounds.lo IS NULL OR s.Date_ID > bounds.lo) AND s.Date_ID <= bounds.hi
)
SELECT 'branch' AS dimension, x.Branch_ID AS natural_key
FROM (SELECT DISTINCT Branch_ID FROM w WHERE Branch_ID IS NOT NULL) x
WHERE NOT EXISTS (SELECT 1 FROM gold_dim_branch d WHERE d.Branch_ID = x.Branch_ID)
UNION ALL
SELECT 'dealer' AS dimension, x.Dealer_ID AS natural_key
FROM (SELECT DISTINCT Dealer_ID FROM w WHERE Dealer_ID IS NOT NULL) x
WHERE NOT EXISTS (SELECT 1 FROM gold_dim_dealer d WHERE d.Dealer_ID = x.Dealer_ID)
UNION ALL
SELECT 'model' AS dimension, x.Model_ID AS natural_key
FROM (SELECT DISTINCT Model_ID FROM w WHERE Model_ID IS NOT NULL) x
WHERE NOT EXISTS (SELECT 1 FROM gold_dim_model d WHERE d.Model_ID = x.Model_ID)
UNION ALL
SELECT 'date' AS dimension, x.Date_ID AS natural_key
FROM (SELECT DISTINCT Date_ID FROM w WHERE Date_ID IS NOT NULL) x
WHERE NOT EXISTS (SELECT 1 FROM gold_dim_date d WHERE d.Date_ID = x.Date_ID)

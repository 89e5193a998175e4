-- The gold window's sales with stored surrogate keys.
WITH bounds AS (
  SELECT (SELECT max(last_value) FROM load_watermarks WHERE stage = 'gold') AS lo,
         (SELECT max(Date_ID) FROM car_sales_staging WHERE regexp_full_match(Date_ID, 'DT[0-9]{5}')) AS hi
), w AS (
  SELECT s.* FROM car_sales_staging s, bounds
  WHERE regexp_full_match(s.Date_ID, 'DT[0-9]{5}') AND (bounds.lo IS NULL OR s.Date_ID > bounds.lo) AND s.Date_ID <= bounds.hi
)
SELECT w.Branch_ID, w.Dealer_ID, w.Date_ID, w.Model_ID, w.Revenue, w.Units_Sold,
       k_branch.dim_branch_key, k_dealer.dim_dealer_key, k_date.dim_date_key, k_model.dim_model_key
FROM w
LEFT JOIN (SELECT Branch_ID, min(dim_branch_key) AS dim_branch_key FROM gold_dim_branch WHERE Branch_ID IS NOT NULL GROUP BY Branch_ID) k_branch ON k_branch.Branch_ID = w.Branch_ID
LEFT JOIN (SELECT Dealer_ID, min(dim_dealer_key) AS dim_dealer_key FROM gold_dim_dealer WHERE Dealer_ID IS NOT NULL GROUP BY Dealer_ID) k_dealer ON k_dealer.Dealer_ID = w.Dealer_ID
LEFT JOIN (SELECT Model_ID, min(dim_model_key) AS dim_model_key FROM gold_dim_model WHERE Model_ID IS NOT NULL GROUP BY Model_ID) k_model ON k_model.Model_ID = w.Model_ID
LEFT JOIN (SELECT Date_ID, min(dim_date_key) AS dim_date_key FROM gold_dim_date WHERE Date_ID IS NOT NULL GROUP BY Date_ID) k_date ON k_date.Date_ID = w.Date_ID

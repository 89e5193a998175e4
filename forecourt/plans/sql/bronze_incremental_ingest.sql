-- The bronze batch: staging rows above the bronze mark, tagged with that mark.
WITH bounds AS (
  SELECT (SELECT max(last_value) FROM load_watermarks WHERE stage = 'bronze') AS lo,
         (SELECT max(Date_ID) FROM car_sales_staging WHERE regexp_full_match(Date_ID, 'DT[0-9]{5}')) AS hi
), w AS (
  SELECT s.* FROM car_sales_staging s, bounds
  WHERE regexp_full_match(s.Date_ID, 'DT[0-9]{5}') AND (bounds.lo IS NULL OR s.Date_ID > bounds.lo) AND s.Date_ID <= bounds.hi
)
SELECT Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, Day, Month, Year, BranchName, DealerName, Product_Name, (SELECT lo FROM bounds) AS batch_id FROM w

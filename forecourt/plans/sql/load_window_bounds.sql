-- Current marks, newest staging date code and the pending window's row count.
WITH bounds AS (
  SELECT (SELECT max(last_value) FROM load_watermarks WHERE stage = 'gold') AS lo,
         (SELECT max(Date_ID) FROM car_sales_staging WHERE regexp_full_match(Date_ID, 'DT[0-9]{5}')) AS hi
), w AS (
  SELECT s.* FROM car_sales_staging s, bounds
  WHERE regexp_full_match(s.Date_ID, 'DT[0-9]{5}') AND (bounds.lo IS NULL OR s.Date_ID > bounds.lo) AND s.Date_ID <= bounds.hi
)
SELECT (SELECT max(last_value) FROM load_watermarks WHERE stage = 'bronze') AS bronze_last,
       bounds.lo AS gold_last, bounds.hi AS current_value, (SELECT count(*) FROM w) AS window_rows
FROM bounds

-- The date dimension after a type 1 upsert from the gold window.
WITH bounds AS (
  SELECT (SELECT max(last_value) FROM load_watermarks WHERE stage = 'gold') AS lo,
         (SELECT max(Date_ID) FROM car_sales_staging WHERE regexp_full_match(Date_ID, 'DT[0-9]{5}')) AS hi
), w AS (
  SELECT s.* FROM car_sales_staging s, bounds
  WHERE regexp_full_match(s.Date_ID, 'DT[0-9]{5}') AND (bounds.lo IS NULL OR s.Date_ID > bounds.lo) AND s.Date_ID <= bounds.hi
),
i_date AS (SELECT DISTINCT Date_ID FROM w WHERE Date_ID IS NOT NULL),
u_date AS (
  SELECT d.Date_ID, d.dim_date_key FROM gold_dim_date d
  UNION ALL
  SELECT i.Date_ID, CAST((SELECT coalesce(max(dim_date_key), 0) FROM gold_dim_date) + row_number() OVER (ORDER BY i.Date_ID) AS BIGINT) AS dim_date_key FROM i_date i WHERE NOT EXISTS (SELECT 1 FROM gold_dim_date d WHERE d.Date_ID = i.Date_ID)
)
SELECT * FROM u_date

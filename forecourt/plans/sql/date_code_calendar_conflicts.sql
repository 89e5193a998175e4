-- Date codes whose rows name more than one real calendar day.
WITH d AS (
  SELECT Date_ID, TRY(make_date(Year, Month, Day)) AS d
  FROM car_sales_staging
  WHERE regexp_full_match(Date_ID, 'DT[0-9]{5}') AND Year IS NOT NULL AND Month IS NOT NULL AND Day IS NOT NULL
)
SELECT Date_ID, count(DISTINCT d) AS n_dates, min(d) AS first_date, max(d) AS last_date
FROM d WHERE d IS NOT NULL
GROUP BY Date_ID
HAVING count(DISTINCT d) >= 2

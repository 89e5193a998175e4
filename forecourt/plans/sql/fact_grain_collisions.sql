-- Gold window sales that share branch, dealer, date and model.
WITH bounds AS (
  SELECT (SELECT max(last_value) FROM load_watermarks WHERE stage = 'gold') AS lo,
         (SELECT max(Date_ID) FROM car_sales_staging WHERE regexp_full_match(Date_ID, 'DT[0-9]{5}')) AS hi
), w AS (
  SELECT s.* FROM car_sales_staging s, bounds
  WHERE regexp_full_match(s.Date_ID, 'DT[0-9]{5}') AND (bounds.lo IS NULL OR s.Date_ID > bounds.lo) AND s.Date_ID <= bounds.hi
)
SELECT Branch_ID, Dealer_ID, Date_ID, Model_ID, count(*) AS n_rows,
       count(DISTINCT (Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, Day, Month, Year, BranchName, DealerName, Product_Name)) AS n_distinct_rows, CAST(sum(Revenue) AS BIGINT) AS revenue
FROM w GROUP BY Branch_ID, Dealer_ID, Date_ID, Model_ID HAVING count(*) >= 2

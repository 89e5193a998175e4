-- Sales that bronze and the source hold in different numbers, on dates that bronze covers.
WITH b AS (
  SELECT coalesce((SELECT min(batch_id) FROM bronze_sales), '') AS low,
         coalesce((SELECT max(last_value) FROM load_watermarks WHERE stage = 'bronze'), 'DU') AS high
), rows_of AS (
  SELECT 1 AS b, 0 AS s, * EXCLUDE (batch_id) FROM bronze_sales
  UNION ALL BY NAME SELECT 0 AS b, 1 AS s, * FROM car_sales_staging
)
SELECT Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, Day, Month, Year, BranchName, DealerName, Product_Name,
       sum(b)::BIGINT AS bronze_copies, sum(s)::BIGINT AS staging_copies
FROM rows_of
WHERE regexp_full_match(Date_ID, 'DT[0-9]{5}') AND Date_ID > (SELECT low FROM b) AND Date_ID <= (SELECT high FROM b)
GROUP BY ALL HAVING sum(b) <> sum(s)

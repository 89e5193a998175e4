-- Units per year and branch name over bronze and, counted anew, over the source.
WITH rows_of AS (
  SELECT Year, BranchName, Units_Sold AS old_units, NULL AS new_units, 0 AS n FROM bronze_sales
  UNION ALL
  SELECT Year, BranchName, NULL, Units_Sold, 1 FROM car_sales_staging
  WHERE regexp_full_match(Date_ID, 'DT[0-9]{5}') AND Date_ID > coalesce((SELECT min(batch_id) FROM bronze_sales), '')
)
SELECT Year, BranchName, sum(old_units)::BIGINT AS Previous_Units, sum(new_units)::BIGINT AS Total_Units_Sold, sum(n)::BIGINT AS n_sales
FROM rows_of GROUP BY Year, BranchName

-- Units per year and branch name once every staged row has arrived.
SELECT Year, BranchName, CAST(sum(Units_Sold) AS BIGINT) AS Total_Units_Sold
FROM car_sales_staging
GROUP BY Year, BranchName

-- Total units per year and branch name, year ascending, total descending.
SELECT Year, BranchName, CAST(sum(Units_Sold) AS BIGINT) AS Total_Units_Sold
FROM car_sales_staging
GROUP BY Year, BranchName
ORDER BY Year ASC NULLS FIRST, Total_Units_Sold DESC NULLS LAST, BranchName ASC NULLS FIRST

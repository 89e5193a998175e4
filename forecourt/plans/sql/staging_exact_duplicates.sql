-- Groups of staging rows equal in every column, with their size.
SELECT Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, Day, Month, Year,
       BranchName, DealerName, Product_Name, count(*) AS n_copies
FROM car_sales_staging
GROUP BY ALL
HAVING count(*) >= 2

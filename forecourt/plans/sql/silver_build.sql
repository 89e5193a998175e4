-- Every staged sale with its model category and revenue per unit.
SELECT Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, Day, Month, Year,
       BranchName, DealerName, Product_Name,
       split_part(Model_ID, '-', 1) AS model_category,
       CASE WHEN Units_Sold = 0 THEN NULL ELSE CAST(Revenue AS DOUBLE) / CAST(Units_Sold AS DOUBLE) END AS RevPerUnit
FROM car_sales_staging

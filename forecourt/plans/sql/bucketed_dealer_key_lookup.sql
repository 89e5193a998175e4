-- Every staged sale with the smallest key of its dealer.
SELECT Dealer_ID, Date_ID, Revenue, Units_Sold, dim_dealer_key
FROM car_sales_staging
LEFT JOIN (SELECT Dealer_ID, min(dim_dealer_key) AS dim_dealer_key FROM gold_dim_dealer GROUP BY Dealer_ID) USING (Dealer_ID)

-- Distinct dealers and sales per branch and year.
SELECT Branch_ID, Year, count(DISTINCT Dealer_ID) AS n_dealers, count(*) AS n_sales
FROM car_sales_staging
WHERE Branch_ID IS NOT NULL AND Dealer_ID IS NOT NULL AND Year IS NOT NULL
GROUP BY Branch_ID, Year

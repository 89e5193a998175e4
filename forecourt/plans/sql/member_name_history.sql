-- Every name of each branch and dealer ID, with first and last date code and sales.
WITH r AS (SELECT * FROM car_sales_staging WHERE regexp_full_match(Date_ID, 'DT[0-9]{5}'))
SELECT 'branch' AS dimension, Branch_ID AS natural_key, BranchName AS name,
       min(Date_ID) AS first_date_id, max(Date_ID) AS last_date_id, count(*) AS n_sales
FROM r WHERE Branch_ID IS NOT NULL GROUP BY Branch_ID, BranchName
UNION ALL
SELECT 'dealer', Dealer_ID, DealerName, min(Date_ID), max(Date_ID), count(*)
FROM r WHERE Dealer_ID IS NOT NULL GROUP BY Dealer_ID, DealerName

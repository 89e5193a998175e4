-- The fact rebuilt from every valid staging row, keys restarting at 1.
WITH v AS (SELECT * FROM car_sales_staging WHERE regexp_full_match(Date_ID, 'DT[0-9]{5}')),
i_branch AS (
  SELECT Branch_ID, BranchName FROM (
    SELECT Branch_ID, BranchName, row_number() OVER (PARTITION BY Branch_ID ORDER BY Date_ID DESC, BranchName DESC NULLS LAST) AS rn
    FROM v WHERE Branch_ID IS NOT NULL) WHERE rn = 1
),
r_branch AS (SELECT *, CAST(row_number() OVER (ORDER BY Branch_ID) AS BIGINT) AS dim_branch_key FROM i_branch),
i_dealer AS (
  SELECT Dealer_ID, DealerName FROM (
    SELECT Dealer_ID, DealerName, row_number() OVER (PARTITION BY Dealer_ID ORDER BY Date_ID DESC, DealerName DESC NULLS LAST) AS rn
    FROM v WHERE Dealer_ID IS NOT NULL) WHERE rn = 1
),
r_dealer AS (SELECT *, CAST(row_number() OVER (ORDER BY Dealer_ID) AS BIGINT) AS dim_dealer_key FROM i_dealer),
i_model AS (SELECT DISTINCT Model_ID, split_part(Model_ID, '-', 1) AS model_category FROM v WHERE Model_ID IS NOT NULL),
r_model AS (SELECT *, CAST(row_number() OVER (ORDER BY Model_ID) AS BIGINT) AS dim_model_key FROM i_model),
i_date AS (SELECT DISTINCT Date_ID FROM v WHERE Date_ID IS NOT NULL),
r_date AS (SELECT *, CAST(row_number() OVER (ORDER BY Date_ID) AS BIGINT) AS dim_date_key FROM i_date)
SELECT v.Revenue, v.Units_Sold,
       CASE WHEN v.Units_Sold = 0 THEN NULL ELSE CAST(v.Revenue AS DOUBLE) / CAST(v.Units_Sold AS DOUBLE) END AS RevPerUnit,
       r_branch.dim_branch_key, r_dealer.dim_dealer_key, r_date.dim_date_key, r_model.dim_model_key
FROM v
LEFT JOIN r_branch ON r_branch.Branch_ID = v.Branch_ID
LEFT JOIN r_dealer ON r_dealer.Dealer_ID = v.Dealer_ID
LEFT JOIN r_model ON r_model.Model_ID = v.Model_ID
LEFT JOIN r_date ON r_date.Date_ID = v.Date_ID

-- The stored fact with natural keys and names of the members its keys point at.
WITH br AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dim_branch_key ORDER BY Branch_ID ASC NULLS FIRST, BranchName ASC NULLS FIRST) AS rn FROM gold_dim_branch WHERE dim_branch_key IS NOT NULL) WHERE rn = 1),
de AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dim_dealer_key ORDER BY Dealer_ID ASC NULLS FIRST, DealerName ASC NULLS FIRST) AS rn FROM gold_dim_dealer WHERE dim_dealer_key IS NOT NULL) WHERE rn = 1),
mo AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dim_model_key ORDER BY Model_ID ASC NULLS FIRST, model_category ASC NULLS FIRST) AS rn FROM gold_dim_model WHERE dim_model_key IS NOT NULL) WHERE rn = 1),
da AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dim_date_key ORDER BY Date_ID ASC NULLS FIRST) AS rn FROM gold_dim_date WHERE dim_date_key IS NOT NULL) WHERE rn = 1)
SELECT br.Branch_ID, br.BranchName, de.Dealer_ID, de.DealerName, da.Date_ID, mo.Model_ID, mo.model_category,
       f.Revenue, f.Units_Sold, f.RevPerUnit
FROM gold_fact_sales f
LEFT JOIN br ON br.dim_branch_key = f.dim_branch_key
LEFT JOIN de ON de.dim_dealer_key = f.dim_dealer_key
LEFT JOIN da ON da.dim_date_key = f.dim_date_key
LEFT JOIN mo ON mo.dim_model_key = f.dim_model_key

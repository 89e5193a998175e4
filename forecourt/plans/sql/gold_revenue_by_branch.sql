-- Revenue and units per branch member of the stored star.
WITH br AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dim_branch_key ORDER BY Branch_ID ASC NULLS FIRST, BranchName ASC NULLS FIRST) AS rn FROM gold_dim_branch WHERE dim_branch_key IS NOT NULL) WHERE rn = 1)
SELECT br.Branch_ID, br.BranchName, count(*) AS n_facts,
       CAST(sum(f.Revenue) AS BIGINT) AS revenue, CAST(sum(f.Units_Sold) AS BIGINT) AS units
FROM gold_fact_sales f LEFT JOIN br ON br.dim_branch_key = f.dim_branch_key
GROUP BY br.Branch_ID, br.BranchName

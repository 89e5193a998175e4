-- Units and revenue per model category of the stored star.
WITH mo AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dim_model_key ORDER BY Model_ID ASC NULLS FIRST, model_category ASC NULLS FIRST) AS rn FROM gold_dim_model WHERE dim_model_key IS NOT NULL) WHERE rn = 1)
SELECT mo.model_category, count(*) AS n_facts,
       CAST(sum(f.Units_Sold) AS BIGINT) AS units, CAST(sum(f.Revenue) AS BIGINT) AS revenue
FROM gold_fact_sales f LEFT JOIN mo ON mo.dim_model_key = f.dim_model_key
GROUP BY mo.model_category

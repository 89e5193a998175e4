-- Stored fact rows sharing all four surrogate keys.
SELECT dim_branch_key, dim_dealer_key, dim_date_key, dim_model_key, count(*) AS n_rows,
       count(DISTINCT (Revenue, Units_Sold, RevPerUnit, dim_branch_key, dim_dealer_key, dim_date_key, dim_model_key)) AS n_distinct_rows,
       CAST(sum(Revenue) AS BIGINT) AS revenue
FROM gold_fact_sales
GROUP BY dim_branch_key, dim_dealer_key, dim_date_key, dim_model_key
HAVING count(*) >= 2

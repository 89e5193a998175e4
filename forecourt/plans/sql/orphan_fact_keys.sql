-- Fact rows per dimension whose key is NULL or matches no member.
SELECT 'branch' AS dimension, count(*) FILTER (WHERE f.dim_branch_key IS NULL) AS n_null,
       count(*) FILTER (WHERE f.dim_branch_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM gold_dim_branch d WHERE d.dim_branch_key = f.dim_branch_key)) AS n_orphan,
       count(DISTINCT f.dim_branch_key) FILTER (WHERE f.dim_branch_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM gold_dim_branch d WHERE d.dim_branch_key = f.dim_branch_key)) AS n_orphan_keys
FROM gold_fact_sales f
UNION ALL
SELECT 'dealer' AS dimension, count(*) FILTER (WHERE f.dim_dealer_key IS NULL) AS n_null,
       count(*) FILTER (WHERE f.dim_dealer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM gold_dim_dealer d WHERE d.dim_dealer_key = f.dim_dealer_key)) AS n_orphan,
       count(DISTINCT f.dim_dealer_key) FILTER (WHERE f.dim_dealer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM gold_dim_dealer d WHERE d.dim_dealer_key = f.dim_dealer_key)) AS n_orphan_keys
FROM gold_fact_sales f
UNION ALL
SELECT 'model' AS dimension, count(*) FILTER (WHERE f.dim_model_key IS NULL) AS n_null,
       count(*) FILTER (WHERE f.dim_model_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM gold_dim_model d WHERE d.dim_model_key = f.dim_model_key)) AS n_orphan,
       count(DISTINCT f.dim_model_key) FILTER (WHERE f.dim_model_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM gold_dim_model d WHERE d.dim_model_key = f.dim_model_key)) AS n_orphan_keys
FROM gold_fact_sales f
UNION ALL
SELECT 'date' AS dimension, count(*) FILTER (WHERE f.dim_date_key IS NULL) AS n_null,
       count(*) FILTER (WHERE f.dim_date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM gold_dim_date d WHERE d.dim_date_key = f.dim_date_key)) AS n_orphan,
       count(DISTINCT f.dim_date_key) FILTER (WHERE f.dim_date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM gold_dim_date d WHERE d.dim_date_key = f.dim_date_key)) AS n_orphan_keys
FROM gold_fact_sales f

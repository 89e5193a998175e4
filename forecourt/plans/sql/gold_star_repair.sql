-- Surrogate keys the repair removes, what replaces them, and the facts that held them.
WITH m AS (
  SELECT 'branch' AS dimension, Branch_ID AS natural_key, dim_branch_key AS k FROM gold_dim_branch
  UNION ALL
  SELECT 'dealer' AS dimension, Dealer_ID AS natural_key, dim_dealer_key AS k FROM gold_dim_dealer
  UNION ALL
  SELECT 'model' AS dimension, Model_ID AS natural_key, dim_model_key AS k FROM gold_dim_model
  UNION ALL
  SELECT 'date' AS dimension, Date_ID AS natural_key, dim_date_key AS k FROM gold_dim_date
), f AS (
  SELECT 'branch' AS dimension, dim_branch_key AS k, count(*) AS n FROM gold_fact_sales GROUP BY ALL
  UNION ALL
  SELECT 'dealer' AS dimension, dim_dealer_key AS k, count(*) AS n FROM gold_fact_sales GROUP BY ALL
  UNION ALL
  SELECT 'model' AS dimension, dim_model_key AS k, count(*) AS n FROM gold_fact_sales GROUP BY ALL
  UNION ALL
  SELECT 'date' AS dimension, dim_date_key AS k, count(*) AS n FROM gold_fact_sales GROUP BY ALL
), sound AS (
  SELECT dimension, k, any_value(natural_key) AS natural_key FROM (SELECT DISTINCT * FROM m) GROUP BY dimension, k HAVING count(*) = 1
), ranked AS (
  SELECT *, CASE WHEN natural_key IS NOT NULL THEN min(k) OVER (PARTITION BY dimension, natural_key) END AS new_key FROM sound
)
SELECT r.dimension, r.natural_key, r.k AS old_key, r.new_key, coalesce(f.n, 0) AS n_facts
FROM ranked r LEFT JOIN f ON f.dimension = r.dimension AND f.k = r.k WHERE r.k IS DISTINCT FROM r.new_key

-- Members of the earlier version that the later one no longer holds under their key.
WITH e AS (
  SELECT DISTINCT 'branch' AS dimension, Branch_ID AS natural_key, dim_branch_key AS k FROM gold_prev_dim_branch WHERE Branch_ID IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'dealer' AS dimension, Dealer_ID AS natural_key, dim_dealer_key AS k FROM gold_prev_dim_dealer WHERE Dealer_ID IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'model' AS dimension, Model_ID AS natural_key, dim_model_key AS k FROM gold_prev_dim_model WHERE Model_ID IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'date' AS dimension, Date_ID AS natural_key, dim_date_key AS k FROM gold_prev_dim_date WHERE Date_ID IS NOT NULL
), l AS (
  SELECT DISTINCT 'branch' AS dimension, Branch_ID AS natural_key, dim_branch_key AS k FROM gold_dim_branch WHERE Branch_ID IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'dealer' AS dimension, Dealer_ID AS natural_key, dim_dealer_key AS k FROM gold_dim_dealer WHERE Dealer_ID IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'model' AS dimension, Model_ID AS natural_key, dim_model_key AS k FROM gold_dim_model WHERE Model_ID IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'date' AS dimension, Date_ID AS natural_key, dim_date_key AS k FROM gold_dim_date WHERE Date_ID IS NOT NULL
)
SELECT e.dimension, e.natural_key, e.k AS old_key,
       coalesce((SELECT list(l.k ORDER BY l.k) FROM l WHERE l.dimension = e.dimension AND l.natural_key = e.natural_key), []) AS new_keys
FROM e WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.dimension = e.dimension AND l.natural_key = e.natural_key AND l.k = e.k)

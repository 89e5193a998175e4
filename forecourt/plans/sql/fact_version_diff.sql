-- Fact rows inserted, replaced, kept and deleted between two versions, per date key.
WITH e AS (
  SELECT Revenue, Units_Sold, RevPerUnit, dim_branch_key, dim_dealer_key, dim_date_key, dim_model_key FROM gold_prev_fact_sales
), l AS (
  SELECT Revenue, Units_Sold, RevPerUnit, dim_branch_key, dim_dealer_key, dim_date_key, dim_model_key FROM gold_fact_sales
), kept AS (SELECT dim_date_key, count(*) AS n FROM (SELECT * FROM e INTERSECT ALL SELECT * FROM l) GROUP BY ALL),
gone AS (SELECT dim_branch_key, dim_dealer_key, dim_date_key, dim_model_key, count(*) AS n FROM (SELECT * FROM e EXCEPT ALL SELECT * FROM l) GROUP BY ALL),
come AS (SELECT dim_branch_key, dim_dealer_key, dim_date_key, dim_model_key, count(*) AS n FROM (SELECT * FROM l EXCEPT ALL SELECT * FROM e) GROUP BY ALL),
parts AS (
  SELECT dim_date_key, 0 AS come, 0 AS gone, 0 AS replaced, n AS kept FROM kept
  UNION ALL SELECT dim_date_key, n, 0, 0, 0 FROM come
  UNION ALL SELECT dim_date_key, 0, n, 0, 0 FROM gone
  UNION ALL
  SELECT gone.dim_date_key, 0, 0, least(gone.n, come.n), 0 FROM gone JOIN come
    ON gone.dim_branch_key IS NOT DISTINCT FROM come.dim_branch_key AND gone.dim_dealer_key IS NOT DISTINCT FROM come.dim_dealer_key
   AND gone.dim_date_key IS NOT DISTINCT FROM come.dim_date_key AND gone.dim_model_key IS NOT DISTINCT FROM come.dim_model_key
)
SELECT dim_date_key, CAST(sum(come) - sum(replaced) AS BIGINT) AS inserted, CAST(sum(replaced) AS BIGINT) AS replaced,
       CAST(sum(kept) AS BIGINT) AS kept, CAST(sum(gone) - sum(replaced) AS BIGINT) AS deleted
FROM parts GROUP BY dim_date_key

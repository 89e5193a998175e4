-- A second run on unchanged inputs inserts, updates and deletes nothing.
SELECT table_name, CAST(0 AS BIGINT) AS inserted, CAST(0 AS BIGINT) AS updated, CAST(0 AS BIGINT) AS deleted
FROM (VALUES ('dim_branch'), ('dim_dealer'), ('dim_date'), ('dim_model'), ('fact_sales')) AS t(table_name)

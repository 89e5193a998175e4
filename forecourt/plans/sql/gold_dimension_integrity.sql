-- Per stored dimension: members, NULL IDs, repeated IDs and keys, key range.
SELECT 'branch' AS dimension, count(*) AS n_members, count(*) FILTER (WHERE Branch_ID IS NULL) AS n_null_ids,
       (SELECT count(*) FROM (SELECT Branch_ID FROM gold_dim_branch WHERE Branch_ID IS NOT NULL GROUP BY Branch_ID HAVING count(*) >= 2)) AS n_repeated_ids,
       (SELECT count(*) FROM (SELECT dim_branch_key FROM gold_dim_branch WHERE dim_branch_key IS NOT NULL GROUP BY dim_branch_key HAVING count(*) >= 2)) AS n_repeated_keys,
       min(dim_branch_key) AS min_key, max(dim_branch_key) AS max_key
FROM gold_dim_branch
UNION ALL
SELECT 'dealer' AS dimension, count(*) AS n_members, count(*) FILTER (WHERE Dealer_ID IS NULL) AS n_null_ids,
       (SELECT count(*) FROM (SELECT Dealer_ID FROM gold_dim_dealer WHERE Dealer_ID IS NOT NULL GROUP BY Dealer_ID HAVING count(*) >= 2)) AS n_repeated_ids,
       (SELECT count(*) FROM (SELECT dim_dealer_key FROM gold_dim_dealer WHERE dim_dealer_key IS NOT NULL GROUP BY dim_dealer_key HAVING count(*) >= 2)) AS n_repeated_keys,
       min(dim_dealer_key) AS min_key, max(dim_dealer_key) AS max_key
FROM gold_dim_dealer
UNION ALL
SELECT 'model' AS dimension, count(*) AS n_members, count(*) FILTER (WHERE Model_ID IS NULL) AS n_null_ids,
       (SELECT count(*) FROM (SELECT Model_ID FROM gold_dim_model WHERE Model_ID IS NOT NULL GROUP BY Model_ID HAVING count(*) >= 2)) AS n_repeated_ids,
       (SELECT count(*) FROM (SELECT dim_model_key FROM gold_dim_model WHERE dim_model_key IS NOT NULL GROUP BY dim_model_key HAVING count(*) >= 2)) AS n_repeated_keys,
       min(dim_model_key) AS min_key, max(dim_model_key) AS max_key
FROM gold_dim_model
UNION ALL
SELECT 'date' AS dimension, count(*) AS n_members, count(*) FILTER (WHERE Date_ID IS NULL) AS n_null_ids,
       (SELECT count(*) FROM (SELECT Date_ID FROM gold_dim_date WHERE Date_ID IS NOT NULL GROUP BY Date_ID HAVING count(*) >= 2)) AS n_repeated_ids,
       (SELECT count(*) FROM (SELECT dim_date_key FROM gold_dim_date WHERE dim_date_key IS NOT NULL GROUP BY dim_date_key HAVING count(*) >= 2)) AS n_repeated_keys,
       min(dim_date_key) AS min_key, max(dim_date_key) AS max_key
FROM gold_dim_date

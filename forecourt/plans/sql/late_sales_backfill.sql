-- The stored fact plus the late sales whose members gold lacks.
WITH g AS (SELECT max(last_value) AS v FROM load_watermarks WHERE stage = 'gold'),
l AS (
  SELECT s.* FROM car_sales_staging s, g
  WHERE regexp_full_match(s.Date_ID, 'DT[0-9]{5}') AND s.Date_ID <= g.v
), f AS (
  SELECT l.*, list_filter([CASE WHEN l.Branch_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM gold_dim_branch d WHERE d.Branch_ID = l.Branch_ID) THEN 'branch' END,
         CASE WHEN l.Dealer_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM gold_dim_dealer d WHERE d.Dealer_ID = l.Dealer_ID) THEN 'dealer' END,
         CASE WHEN l.Model_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM gold_dim_model d WHERE d.Model_ID = l.Model_ID) THEN 'model' END], lambda x: x IS NOT NULL) AS missing
  FROM l
),
late AS (SELECT * FROM f WHERE len(missing) > 0),
m_branch AS (
  SELECT Branch_ID, dim_branch_key FROM gold_dim_branch WHERE Branch_ID IS NOT NULL
  UNION ALL
  SELECT Branch_ID, (SELECT coalesce(max(dim_branch_key), 0) FROM gold_dim_branch) + row_number() OVER (ORDER BY Branch_ID)
  FROM (SELECT DISTINCT Branch_ID FROM late WHERE Branch_ID IS NOT NULL AND Branch_ID NOT IN (SELECT Branch_ID FROM gold_dim_branch WHERE Branch_ID IS NOT NULL))
),
m_dealer AS (
  SELECT Dealer_ID, dim_dealer_key FROM gold_dim_dealer WHERE Dealer_ID IS NOT NULL
  UNION ALL
  SELECT Dealer_ID, (SELECT coalesce(max(dim_dealer_key), 0) FROM gold_dim_dealer) + row_number() OVER (ORDER BY Dealer_ID)
  FROM (SELECT DISTINCT Dealer_ID FROM late WHERE Dealer_ID IS NOT NULL AND Dealer_ID NOT IN (SELECT Dealer_ID FROM gold_dim_dealer WHERE Dealer_ID IS NOT NULL))
),
m_model AS (
  SELECT Model_ID, dim_model_key FROM gold_dim_model WHERE Model_ID IS NOT NULL
  UNION ALL
  SELECT Model_ID, (SELECT coalesce(max(dim_model_key), 0) FROM gold_dim_model) + row_number() OVER (ORDER BY Model_ID)
  FROM (SELECT DISTINCT Model_ID FROM late WHERE Model_ID IS NOT NULL AND Model_ID NOT IN (SELECT Model_ID FROM gold_dim_model WHERE Model_ID IS NOT NULL))
),
m_date AS (
  SELECT Date_ID, dim_date_key FROM gold_dim_date WHERE Date_ID IS NOT NULL
  UNION ALL
  SELECT Date_ID, (SELECT coalesce(max(dim_date_key), 0) FROM gold_dim_date) + row_number() OVER (ORDER BY Date_ID)
  FROM (SELECT DISTINCT Date_ID FROM late WHERE Date_ID IS NOT NULL AND Date_ID NOT IN (SELECT Date_ID FROM gold_dim_date WHERE Date_ID IS NOT NULL))
)
SELECT Revenue, Units_Sold, RevPerUnit, dim_branch_key, dim_dealer_key, dim_date_key, dim_model_key FROM gold_fact_sales
UNION ALL
SELECT Revenue, Units_Sold, CASE WHEN Units_Sold <> 0 THEN CAST(Revenue AS DOUBLE) / Units_Sold END,
       (SELECT min(dim_branch_key) FROM m_branch WHERE m_branch.Branch_ID = late.Branch_ID) AS dim_branch_key,
       (SELECT min(dim_dealer_key) FROM m_dealer WHERE m_dealer.Dealer_ID = late.Dealer_ID) AS dim_dealer_key,
       (SELECT min(dim_date_key) FROM m_date WHERE m_date.Date_ID = late.Date_ID) AS dim_date_key,
       (SELECT min(dim_model_key) FROM m_model WHERE m_model.Model_ID = late.Model_ID) AS dim_model_key
FROM late

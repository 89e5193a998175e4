-- Rows at or below the gold mark that name a member gold lacks.
WITH g AS (SELECT max(last_value) AS v FROM load_watermarks WHERE stage = 'gold'),
l AS (
  SELECT s.* FROM car_sales_staging s, g
  WHERE regexp_full_match(s.Date_ID, 'DT[0-9]{5}') AND s.Date_ID <= g.v
), f AS (
  SELECT l.*, list_filter([CASE WHEN l.Branch_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM gold_dim_branch d WHERE d.Branch_ID = l.Branch_ID) THEN 'branch' END,
         CASE WHEN l.Dealer_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM gold_dim_dealer d WHERE d.Dealer_ID = l.Dealer_ID) THEN 'dealer' END,
         CASE WHEN l.Model_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM gold_dim_model d WHERE d.Model_ID = l.Model_ID) THEN 'model' END], lambda x: x IS NOT NULL) AS missing
  FROM l
)
SELECT Branch_ID, Dealer_ID, Model_ID, Revenue, Units_Sold, Date_ID, Day, Month, Year, BranchName, DealerName, Product_Name, missing FROM f WHERE len(missing) > 0

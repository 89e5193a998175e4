-- The dealer dimension after a type 1 upsert from the gold window.
WITH bounds AS (
  SELECT (SELECT max(last_value) FROM load_watermarks WHERE stage = 'gold') AS lo,
         (SELECT max(Date_ID) FROM car_sales_staging WHERE regexp_full_match(Date_ID, 'DT[0-9]{5}')) AS hi
), w AS (
  SELECT s.* FROM car_sales_staging s, bounds
  WHERE regexp_full_match(s.Date_ID, 'DT[0-9]{5}') AND (bounds.lo IS NULL OR s.Date_ID > bounds.lo) AND s.Date_ID <= bounds.hi
),
i_dealer AS (
  SELECT Dealer_ID, DealerName FROM (
    SELECT Dealer_ID, DealerName, row_number() OVER (PARTITION BY Dealer_ID ORDER BY Date_ID DESC, DealerName DESC NULLS LAST) AS rn
    FROM w WHERE Dealer_ID IS NOT NULL) WHERE rn = 1
),
u_dealer AS (
  SELECT d.Dealer_ID, CASE WHEN i.Dealer_ID IS NOT NULL THEN i.DealerName ELSE d.DealerName END AS DealerName, d.dim_dealer_key FROM gold_dim_dealer d LEFT JOIN i_dealer i ON i.Dealer_ID = d.Dealer_ID
  UNION ALL
  SELECT i.Dealer_ID, i.DealerName, CAST((SELECT coalesce(max(dim_dealer_key), 0) FROM gold_dim_dealer) + row_number() OVER (ORDER BY i.Dealer_ID) AS BIGINT) AS dim_dealer_key FROM i_dealer i WHERE NOT EXISTS (SELECT 1 FROM gold_dim_dealer d WHERE d.Dealer_ID = i.Dealer_ID)
)
SELECT * FROM u_dealer

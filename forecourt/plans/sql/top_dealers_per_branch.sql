-- Five highest-revenue dealers per branch, ties by dealer ID.
WITH p AS (
  SELECT Branch_ID, Dealer_ID, CAST(coalesce(sum(Revenue), 0) AS BIGINT) AS revenue
  FROM car_sales_staging
  WHERE Branch_ID IS NOT NULL AND Dealer_ID IS NOT NULL
  GROUP BY Branch_ID, Dealer_ID
), r AS (
  SELECT *, row_number() OVER (PARTITION BY Branch_ID ORDER BY revenue DESC, Dealer_ID ASC) AS rn
  FROM p
)
SELECT Branch_ID, CAST(rn AS INTEGER) AS rank_no, Dealer_ID, revenue FROM r WHERE rn <= 5

-- Each branch's revenue, share of all revenue and rank by revenue.
WITH b AS (
  SELECT Branch_ID, CAST(sum(Revenue) AS BIGINT) AS revenue
  FROM car_sales_staging WHERE Revenue IS NOT NULL GROUP BY Branch_ID
)
SELECT Branch_ID, revenue,
       CAST(revenue AS DOUBLE) / CAST((SELECT sum(revenue) FROM b) AS DOUBLE) AS share,
       CAST(row_number() OVER (ORDER BY revenue DESC, Branch_ID ASC NULLS LAST) AS INTEGER) AS rank_no
FROM b

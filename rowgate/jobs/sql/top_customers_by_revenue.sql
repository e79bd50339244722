-- uses: gated_orders
-- The 20 customers with the highest approved net revenue, ties at the 20th place kept.
, sums AS (
  SELECT customer_id, SUM(order_amount) AS revenue, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count
  FROM passed GROUP BY customer_id HAVING NOT isnan(SUM(order_amount))
), ranked AS (
  SELECT *, CAST(RANK() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank FROM sums
)
SELECT customer_id, rank, round(revenue, 2) AS revenue, order_count FROM ranked
WHERE revenue >= (SELECT min(revenue) FROM (SELECT revenue FROM sums ORDER BY revenue DESC LIMIT 20))

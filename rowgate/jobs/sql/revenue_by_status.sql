-- uses: gated_orders
-- Approved orders and net revenue per status, with the share of all approved revenue.
SELECT status, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count, round(SUM(order_amount), 2) AS gross_revenue,
       SUM(order_amount) / (SELECT SUM(order_amount) FROM passed) AS revenue_share
FROM passed GROUP BY status

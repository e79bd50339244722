-- uses: gated_orders
-- The daily series in report column order.
SELECT order_date, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS active_customers, round(SUM(order_amount), 2) AS gross_revenue
FROM passed GROUP BY order_date

-- uses: gated_orders
-- Daily orders, rounded net revenue and distinct customers of the approved orders.
SELECT order_date, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count, round(SUM(order_amount), 2) AS gross_revenue,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS active_customers
FROM passed GROUP BY order_date

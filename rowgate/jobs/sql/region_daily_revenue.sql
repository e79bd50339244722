-- uses: gated_orders
-- Orders, units and rounded net revenue per region and order date.
SELECT region, order_date, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count,
       CAST(SUM(quantity) AS BIGINT) AS units_sold, round(SUM(order_amount), 2) AS gross_revenue
FROM passed GROUP BY region, order_date

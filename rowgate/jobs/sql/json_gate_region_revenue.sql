-- uses: scanned_web, gated_web
-- Revenue by region of the web-channel orders that pass the order gate.
SELECT region, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count, CAST(SUM(quantity) AS BIGINT) AS units_sold,
       round(SUM(order_amount), 2) AS gross_revenue
FROM web_passed GROUP BY region

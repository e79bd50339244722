-- uses: gated_orders, gated_invoices, scanned_web, gated_web
-- Daily approved volume of the landed feed, the web channel and the invoice export, each gated on its own.
, channels AS (
  SELECT 'orders' AS channel, order_date, order_id, customer_id, order_amount FROM passed
  UNION ALL SELECT 'web', order_date, order_id, customer_id, order_amount FROM web_passed
  UNION ALL SELECT 'invoices', order_date, order_id, customer_id, order_amount FROM inv_tagged WHERE len(reason_codes) = 0
)
SELECT channel, order_date, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count, round(SUM(order_amount), 2) AS gross_revenue,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS active_customers
FROM channels GROUP BY channel, order_date

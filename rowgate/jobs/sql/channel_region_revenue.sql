-- uses: gated_orders, gated_invoices, scanned_web, gated_web
-- Approved orders, units and net revenue per channel and region, each channel gated on its own.
, channels AS (
  SELECT 'orders' AS channel, region, order_id, quantity, order_amount FROM passed
  UNION ALL SELECT 'web', region, order_id, quantity, order_amount FROM web_passed
  UNION ALL SELECT 'invoices', region, order_id, quantity, order_amount FROM inv_tagged WHERE len(reason_codes) = 0
)
SELECT channel, region, CAST(COUNT(order_id) AS BIGINT) AS order_count, CAST(SUM(quantity) AS BIGINT) AS units_sold,
       round(SUM(order_amount), 2) AS gross_revenue
FROM channels GROUP BY channel, region

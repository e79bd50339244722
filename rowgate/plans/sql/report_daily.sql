-- The daily order series, oldest date first, over the stored daily volume table.
SELECT
  order_date,
  order_count,
  active_customers,
  gross_revenue
FROM gold_daily_order_volume
ORDER BY order_date

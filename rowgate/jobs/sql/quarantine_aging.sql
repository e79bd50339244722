-- uses: gated_orders
-- Per reason code: quarantined rows and their waits since landing, in hours.
, waits AS (
  SELECT unnest(reason_codes) AS check_type, landed_at,
         (epoch_us((SELECT max(landed_at) FROM order_feed)) - epoch_us(landed_at)) / 3600000000.0 AS hours
  FROM tagged
)
SELECT check_type, COUNT(*) AS rows, min(landed_at) AS oldest_landed_at, median(hours) AS median_wait_hours, max(hours) AS max_wait_hours
FROM waits GROUP BY check_type

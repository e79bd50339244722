-- uses: gated_orders
-- Per landing date: rows, rows with a readable order time, rows over 24 hours late and the largest delay.
SELECT landing_date, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(order_ts) AS BIGINT) AS timed_rows,
       CAST(count_if(epoch_us(landed_at) - epoch_us(order_ts) > 86400000000) AS BIGINT) AS late_rows,
       max(epoch_us(landed_at) - epoch_us(order_ts)) / 3600000000.0 AS max_delay_hours
FROM tagged GROUP BY landing_date

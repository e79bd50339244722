-- uses: gated_orders
-- Landing days whose pass rate is more than 0.05 below the previous landing day's.
, days AS (
  SELECT landing_date, (COUNT(*) - count_if(quality_status = 'FAIL')) / COUNT(*) AS pass_rate
  FROM tagged GROUP BY landing_date
), paired AS (
  SELECT landing_date, lag(landing_date) OVER (ORDER BY landing_date) AS prev_landing_date, pass_rate,
         lag(pass_rate) OVER (ORDER BY landing_date) AS prev_pass_rate
  FROM days
)
SELECT landing_date, prev_landing_date, pass_rate, prev_pass_rate, pass_rate - prev_pass_rate AS delta
FROM paired WHERE prev_landing_date IS NOT NULL AND prev_pass_rate - pass_rate > 0.05

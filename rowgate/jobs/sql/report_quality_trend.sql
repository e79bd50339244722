-- uses: gated_orders, order_schema_checks
-- Metric rows of the stored summary in report column order.
, totals AS (
  SELECT COUNT(*) AS n, count_if(quality_status = 'FAIL') AS failed,
         coalesce(count_if(quality_status = 'PASS') / nullif(COUNT(*), 0), 1.0) AS rate
  FROM tagged
)
SELECT DATE '2026-07-01' AS metric_date, 'row_quality' AS check_type,
       CASE WHEN failed = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(failed AS BIGINT) AS failure_count, rate AS pass_rate
FROM totals
UNION ALL
SELECT DATE '2026-07-01', code, 'FAIL', CAST(COUNT(*) AS BIGINT), any_value(t.rate)
FROM (SELECT unnest(reason_codes) AS code FROM tagged), totals t GROUP BY code
UNION ALL
SELECT DATE '2026-07-01', check_type, status, CAST(COUNT(*) AS BIGINT), CASE WHEN status = 'PASS' THEN 1.0 ELSE 0.0 END
FROM layer_checks GROUP BY check_type, status

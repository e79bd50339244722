-- uses: gated_orders, order_schema_checks
-- The run's row metric, one metric per fired reason code and one per schema check type and status.
, totals AS (
  SELECT COUNT(*) AS n, count_if(quality_status = 'FAIL') AS failed,
         coalesce(count_if(quality_status = 'PASS') / nullif(COUNT(*), 0), 1.0) AS rate
  FROM tagged
), metric_rows AS (
  SELECT 'row_quality' AS check_type, CASE WHEN failed = 0 THEN 'PASS' ELSE 'FAIL' END AS status, n, failed AS failure_count,
         rate AS pass_rate, 'Record-level gates before Gold' AS details
  FROM totals
  UNION ALL
  SELECT code, 'FAIL', any_value(t.n), COUNT(*), any_value(t.rate), 'Failure count by reason code'
  FROM (SELECT unnest(reason_codes) AS code FROM tagged), totals t GROUP BY code
  UNION ALL
  SELECT check_type, status, any_value(t.n), COUNT(*), CASE WHEN status = 'PASS' THEN 1.0 ELSE 0.0 END, 'Schema contract checks'
  FROM layer_checks, totals t GROUP BY check_type, status
)
SELECT '20260701000000' AS pipeline_run_id, check_type, status, CAST(n AS BIGINT) AS records_checked,
       CAST(failure_count AS BIGINT) AS failure_count, pass_rate, details, DATE '2026-07-01' AS metric_date,
       TIMESTAMPTZ '2026-07-01 00:00:00+00' AS created_at
FROM metric_rows

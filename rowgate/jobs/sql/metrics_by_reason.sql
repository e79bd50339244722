-- uses: gated_orders
-- One metric row per reason code that fired, with the run-wide pass rate.
, totals AS (
  SELECT COUNT(*) AS n, coalesce(count_if(quality_status = 'PASS') / nullif(COUNT(*), 0), 1.0) AS rate FROM tagged
), codes AS (
  SELECT unnest(reason_codes) AS check_type FROM tagged WHERE quality_status = 'FAIL'
)
SELECT '20260701000000' AS pipeline_run_id, check_type, 'FAIL' AS status, CAST(t.n AS BIGINT) AS records_checked,
       CAST(COUNT(*) AS BIGINT) AS failure_count, t.rate AS pass_rate, 'Failure count by reason code' AS details,
       DATE '2026-07-01' AS metric_date, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS created_at
FROM codes, totals t GROUP BY check_type, t.n, t.rate

-- uses: gated_orders
-- The run's row_quality metric row.
SELECT '20260701000000' AS pipeline_run_id, 'row_quality' AS check_type,
       CASE WHEN count_if(quality_status = 'FAIL') = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(COUNT(*) AS BIGINT) AS records_checked, CAST(count_if(quality_status = 'FAIL') AS BIGINT) AS failure_count,
       coalesce(count_if(quality_status = 'PASS') / nullif(COUNT(*), 0), 1.0) AS pass_rate,
       'Record-level gates before Gold' AS details, DATE '2026-07-01' AS metric_date,
       TIMESTAMPTZ '2026-07-01 00:00:00+00' AS created_at
FROM tagged

-- uses: gated_orders, order_schema_checks
-- One metric row per schema check type and status.
SELECT '20260701000000' AS pipeline_run_id, check_type, status, CAST((SELECT COUNT(*) FROM tagged) AS BIGINT) AS records_checked,
       CAST(COUNT(*) AS BIGINT) AS failure_count, CASE WHEN status = 'PASS' THEN 1.0 ELSE 0.0 END AS pass_rate,
       'Schema contract checks' AS details, DATE '2026-07-01' AS metric_date, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS created_at
FROM layer_checks GROUP BY check_type, status

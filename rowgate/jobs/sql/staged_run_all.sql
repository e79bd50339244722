-- uses: gated_orders, order_schema_checks
-- Row counts of the eight stored tables of a staged run.
, codes AS (SELECT DISTINCT unnest(reason_codes) AS code FROM tagged),
schema_pairs AS (SELECT DISTINCT check_type, status FROM layer_checks)
SELECT 'bronze_orders' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM order_feed
UNION ALL SELECT 'silver_orders', CAST(COUNT(*) AS BIGINT) FROM silver
UNION ALL SELECT 'schema_quality_checks', CAST(COUNT(*) AS BIGINT) FROM layer_checks
UNION ALL SELECT 'silver_orders_valid', CAST(COUNT(*) AS BIGINT) FROM passed
UNION ALL SELECT 'quarantine_orders', CAST(count_if(quality_status = 'FAIL') AS BIGINT) FROM tagged
UNION ALL SELECT 'quality_metrics_summary', CAST(1 + (SELECT COUNT(*) FROM codes) + (SELECT COUNT(*) FROM schema_pairs) AS BIGINT)
UNION ALL SELECT 'gold_daily_order_volume', CAST(COUNT(DISTINCT order_date) AS BIGINT) FROM passed
UNION ALL SELECT 'gold_revenue_by_region', CAST(COUNT(DISTINCT region) AS BIGINT) FROM passed

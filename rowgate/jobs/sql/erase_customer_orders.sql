-- uses: gated_orders, order_schema_checks
-- Row counts of the eight stored tables before and after customer CU-00077777 is erased.
, codes AS (SELECT DISTINCT unnest(reason_codes) AS code FROM tagged),
schema_pairs AS (SELECT DISTINCT check_type, status FROM layer_checks),
marked AS (SELECT *, customer_id IS NOT DISTINCT FROM 'CU-00077777' AS erased FROM tagged),
other AS (
  SELECT (SELECT COUNT(*) FROM layer_checks) AS checks,
         1 + (SELECT COUNT(*) FROM codes) + (SELECT COUNT(*) FROM schema_pairs) AS metrics
)
SELECT 'bronze_orders' AS table_name, COUNT(*) AS rows_before, count_if(NOT erased)::BIGINT AS rows_after FROM marked
UNION ALL SELECT 'silver_orders', COUNT(*), count_if(NOT erased)::BIGINT FROM marked
UNION ALL SELECT 'schema_quality_checks', checks, checks FROM other
UNION ALL SELECT 'silver_orders_valid', COUNT(*), count_if(NOT erased)::BIGINT FROM marked WHERE quality_status = 'PASS'
UNION ALL SELECT 'quarantine_orders', COUNT(*), count_if(NOT erased)::BIGINT FROM marked WHERE quality_status = 'FAIL'
UNION ALL SELECT 'quality_metrics_summary', metrics, metrics FROM other
UNION ALL SELECT 'gold_daily_order_volume', COUNT(DISTINCT order_date), COUNT(DISTINCT order_date) FILTER (NOT erased) FROM marked WHERE quality_status = 'PASS'
UNION ALL SELECT 'gold_revenue_by_region', COUNT(DISTINCT region), COUNT(DISTINCT region) FILTER (NOT erased) FROM marked WHERE quality_status = 'PASS'

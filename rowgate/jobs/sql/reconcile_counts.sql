-- uses: gated_orders
-- Every row accounted for: checked = passed + quarantined, gold order counts = passed.
, c AS (
  SELECT COUNT(*) AS total_rows, count_if(quality_status = 'PASS') AS passed_rows,
         count_if(quality_status = 'FAIL') AS quarantined_rows FROM tagged
), d AS (SELECT SUM(n) AS daily_orders FROM (SELECT COUNT(DISTINCT order_id) AS n FROM passed GROUP BY order_date)),
r AS (SELECT SUM(n) AS region_orders FROM (SELECT COUNT(DISTINCT order_id) AS n FROM passed GROUP BY region))
SELECT CAST(total_rows AS BIGINT) AS total_rows, CAST(passed_rows AS BIGINT) AS passed_rows,
       CAST(quarantined_rows AS BIGINT) AS quarantined_rows, CAST(coalesce(daily_orders, 0) AS BIGINT) AS daily_orders,
       CAST(coalesce(region_orders, 0) AS BIGINT) AS region_orders,
       total_rows = passed_rows + quarantined_rows AS rows_balanced,
       coalesce(daily_orders, 0) = passed_rows AND coalesce(region_orders, 0) = passed_rows AS gold_balanced
FROM c, d, r

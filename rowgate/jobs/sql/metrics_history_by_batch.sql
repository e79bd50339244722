-- uses: gated_orders
-- Quality metrics of every landing day run on its own rows, duplicates judged within the day.
, day_rows AS (
  SELECT landing_date, promo_code,
    list_filter(reason_codes, lambda x: x <> 'DUPLICATE_ORDER_ID')
    || CASE WHEN duplicate_in_landing_day THEN ['DUPLICATE_ORDER_ID'] ELSE [] END AS codes
  FROM tagged
), days AS (
  SELECT landing_date, COUNT(*) AS n, count_if(len(codes) > 0) AS failed, COUNT(promo_code) AS promo,
         coalesce(count_if(len(codes) = 0) / nullif(COUNT(*), 0), 1.0) AS rate
  FROM day_rows GROUP BY landing_date
), rows_out AS (
  SELECT landing_date, 'row_quality' AS check_type, CASE WHEN failed = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
         failed AS failure_count, rate AS pass_rate, 'Record-level gates before Gold' AS details
  FROM days
  UNION ALL
  SELECT d.landing_date, c.code, 'FAIL', COUNT(*), any_value(d.rate), 'Failure count by reason code'
  FROM (SELECT landing_date, unnest(codes) AS code FROM day_rows) c JOIN days d USING (landing_date)
  GROUP BY d.landing_date, c.code
  UNION ALL
  SELECT landing_date, 'schema_type_match', 'PASS', 18, 1.0, 'Schema contract checks' FROM days
  UNION ALL
  SELECT landing_date, 'schema_extra_column', 'WARN', 1, 0.0, 'Schema contract checks' FROM days WHERE promo > 0
)
SELECT strftime(r.landing_date, '%Y%m%d') AS pipeline_run_id, r.check_type, r.status, CAST(d.n AS BIGINT) AS records_checked,
       CAST(r.failure_count AS BIGINT) AS failure_count, r.pass_rate, r.details, r.landing_date AS metric_date,
       CAST(r.landing_date AS TIMESTAMP) + INTERVAL 86399 SECONDS AS created_at
FROM rows_out r JOIN days d USING (landing_date)

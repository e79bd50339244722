-- uses: gated_orders
-- Per landing date: a row_quality row and one row per reason code that fired that day.
, days AS (
  SELECT landing_date, COUNT(*) AS n, count_if(quality_status = 'FAIL') AS failed FROM tagged GROUP BY landing_date
), codes AS (
  SELECT landing_date, code, COUNT(*) AS k FROM (SELECT landing_date, unnest(reason_codes) AS code FROM tagged)
  GROUP BY landing_date, code
)
SELECT landing_date, 'row_quality' AS check_type, CAST(n AS BIGINT) AS records_checked, CAST(failed AS BIGINT) AS failure_count,
       (n - failed) / n AS pass_rate FROM days
UNION ALL
SELECT c.landing_date, c.code, CAST(d.n AS BIGINT), CAST(c.k AS BIGINT), (d.n - d.failed) / d.n
FROM codes c JOIN days d USING (landing_date)

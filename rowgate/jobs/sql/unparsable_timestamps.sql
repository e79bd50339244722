-- Order time texts the gate reads as NULL (the empty string included), with rows, files and the least file.
WITH p AS (
  SELECT order_ts, source_file,
    regexp_extract(trim(order_ts),
      '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$',
      ['d', 'hm', 'sec', 'zone']) AS g,
    regexp_full_match(trim(order_ts),
      '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$') AS ok
  FROM order_feed WHERE order_ts IS NOT NULL
), parsed AS (
  SELECT *, CASE WHEN ok
          AND (g.hm = '' OR (substr(g.hm, 1, 2) <= '23' AND substr(g.hm, 4, 2) <= '59'))
          AND (g.sec = '' OR substr(g.sec, 2, 2) <= '59')
         THEN TRY_CAST(g.d || 'T' || coalesce(nullif(g.hm, ''), '00:00') || coalesce(nullif(g.sec, ''), ':00')
                       || coalesce(nullif(g.zone, ''), 'Z') AS TIMESTAMPTZ) END AS ts
  FROM p
)
SELECT order_ts, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT source_file) AS BIGINT) AS files,
       min(source_file) AS example_file
FROM parsed WHERE ts IS NULL GROUP BY order_ts

-- Shared CTEs: deviations of web-channel files from the raw order contract (drift).
WITH contract(column_name, kinds) AS (VALUES
  ('order_id', ['VARCHAR', 'NULL']), ('customer_id', ['VARCHAR', 'NULL']), ('order_ts', ['VARCHAR', 'NULL']),
  ('region', ['VARCHAR', 'NULL']), ('product_id', ['VARCHAR', 'NULL']), ('status', ['VARCHAR', 'NULL']),
  ('quantity', ['BIGINT', 'UBIGINT', 'NULL']),
  ('unit_price', ['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL']), ('discount_amount', ['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'])
),
objects AS (
  SELECT source_file, line_no, body FROM order_json_lines
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
pairs AS (
  SELECT source_file, line_no, key, json_type(body, '$."' || key || '"') AS kind
  FROM (SELECT source_file, line_no, body, unnest(json_keys(body)) AS key FROM objects)
),
per_key AS (
  SELECT p.source_file, p.key, COUNT(*) AS present,
         count_if(c.column_name IS NOT NULL AND NOT list_contains(c.kinds, p.kind)) AS mismatched,
         bool_or(c.column_name IS NULL) AS extra
  FROM pairs p LEFT JOIN contract c ON p.key = c.column_name
  GROUP BY p.source_file, p.key
),
files AS (SELECT DISTINCT source_file FROM objects),
drift AS (
SELECT source_file, key AS column_name, 'extra' AS drift_kind, CAST(present AS BIGINT) AS lines FROM per_key WHERE extra
UNION ALL
SELECT source_file, key, 'type', CAST(mismatched AS BIGINT) FROM per_key WHERE NOT extra AND mismatched > 0
UNION ALL
SELECT f.source_file, c.column_name, 'missing', CAST(0 AS BIGINT)
FROM files f, contract c
WHERE NOT EXISTS (SELECT 1 FROM per_key k WHERE k.source_file = f.source_file AND k.key = c.column_name)
)

-- Shared CTEs (continuing gated_orders): schema checks of the order feed and of its silver layer.
, type_names(duck, spark) AS (VALUES
  ('VARCHAR', 'string'), ('BIGINT', 'bigint'), ('INTEGER', 'int'), ('DOUBLE', 'double'), ('BOOLEAN', 'boolean'),
  ('TIMESTAMP WITH TIME ZONE', 'timestamp'), ('TIMESTAMP', 'timestamp_ntz'), ('DATE', 'date')
),
raw_contract(column_name, expected_type) AS (VALUES
  ('order_id', 'string'), ('customer_id', 'string'), ('order_ts', 'string'), ('region', 'string'),
  ('product_id', 'string'), ('quantity', 'bigint'), ('unit_price', 'double'), ('discount_amount', 'double'),
  ('status', 'string')
),
typed_contract(column_name, expected_type) AS (VALUES
  ('order_id', 'string'), ('customer_id', 'string'), ('order_ts', 'timestamp'), ('region', 'string'),
  ('product_id', 'string'), ('quantity', 'int'), ('unit_price', 'double'), ('discount_amount', 'double'),
  ('status', 'string')
),
not_drift(column_name) AS (VALUES ('is_duplicate_order_id'), ('source_file'), ('line_no'), ('landed_at')),
raw_actual AS (
  SELECT c.column_name, t.spark AS actual_type
  FROM information_schema.columns c JOIN type_names t ON c.data_type = t.duck
  WHERE c.table_name = 'order_feed'
),
typed_actual AS (
  SELECT unnest([
    {'column_name': 'order_id', 'duck': typeof(order_id)}, {'column_name': 'customer_id', 'duck': typeof(customer_id)},
    {'column_name': 'order_ts', 'duck': typeof(order_ts)}, {'column_name': 'region', 'duck': typeof(region)},
    {'column_name': 'product_id', 'duck': typeof(product_id)}, {'column_name': 'quantity', 'duck': typeof(quantity)},
    {'column_name': 'unit_price', 'duck': typeof(unit_price)},
    {'column_name': 'discount_amount', 'duck': typeof(discount_amount)}, {'column_name': 'status', 'duck': typeof(status)}
  ], recursive := true)
  FROM (SELECT * FROM silver LIMIT 1)
),
typed_named AS (SELECT a.column_name, t.spark AS actual_type FROM typed_actual a JOIN type_names t ON a.duck = t.duck),
layer_checks AS (
  SELECT 'raw' AS layer, 'schema_missing_column' AS check_type, 'FAIL' AS status, k.column_name, NULL AS actual_type, k.expected_type
  FROM raw_contract k ANTI JOIN raw_actual a USING (column_name)
  UNION ALL
  SELECT 'raw', 'schema_extra_column', 'WARN', a.column_name, a.actual_type, NULL
  FROM raw_actual a ANTI JOIN raw_contract k USING (column_name)
  WHERE NOT starts_with(a.column_name, '_') AND a.column_name NOT IN (SELECT column_name FROM not_drift)
  UNION ALL
  SELECT 'raw', 'schema_type_match', CASE WHEN a.actual_type = k.expected_type THEN 'PASS' ELSE 'FAIL' END,
         k.column_name, a.actual_type, k.expected_type
  FROM raw_contract k JOIN raw_actual a USING (column_name)
  UNION ALL
  SELECT 'typed', 'schema_type_match', CASE WHEN a.actual_type = k.expected_type THEN 'PASS' ELSE 'FAIL' END,
         k.column_name, a.actual_type, k.expected_type
  FROM typed_contract k JOIN typed_named a USING (column_name)
)

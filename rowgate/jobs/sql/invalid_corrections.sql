-- Corrections that cannot be applied, with every problem in a fixed order.
WITH ids AS (SELECT DISTINCT order_id FROM order_feed WHERE order_id IS NOT NULL),
winners AS (
  SELECT order_id, field_name, arg_max(correction_id, (corrected_at, correction_id)) AS winner
  FROM order_corrections GROUP BY order_id, field_name
),
judged AS (
  SELECT c.correction_id, c.order_id, c.field_name,
    list_filter([
      CASE WHEN c.field_name NOT IN ('customer_id', 'order_ts', 'region', 'product_id', 'quantity', 'unit_price',
                                     'discount_amount', 'status') THEN 'UNKNOWN_FIELD' END,
      CASE WHEN ids.order_id IS NULL THEN 'UNKNOWN_ORDER' END,
      CASE WHEN c.new_value IS NULL THEN 'NULL_VALUE' END,
      CASE WHEN w.winner <> c.correction_id THEN 'SUPERSEDED' END
    ], lambda x: x IS NOT NULL) AS problems
  FROM order_corrections c
  LEFT JOIN ids ON c.order_id = ids.order_id
  LEFT JOIN winners w ON c.order_id = w.order_id AND c.field_name = w.field_name
)
SELECT * FROM judged WHERE len(problems) > 0

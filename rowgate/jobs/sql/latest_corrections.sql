-- The winning correction per order and correctable field: latest filed, then greatest id; a NULL value wins too.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, field_name ORDER BY corrected_at DESC, correction_id DESC) AS r
  FROM order_corrections
  WHERE field_name IN ('customer_id', 'order_ts', 'region', 'product_id', 'quantity', 'unit_price', 'discount_amount', 'status')
)
SELECT order_id, field_name, new_value, corrected_at, correction_id, corrected_by FROM ranked WHERE r = 1

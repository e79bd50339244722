-- Shared CTEs: quarantined orders with their winning corrections applied, gated again (retagged).
WITH winners AS (
  SELECT order_id, field_name, new_value, corrected_by FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, field_name ORDER BY corrected_at DESC, correction_id DESC) AS r
    FROM order_corrections
    WHERE field_name IN ('customer_id', 'order_ts', 'region', 'product_id', 'quantity', 'unit_price', 'discount_amount', 'status')
  ) WHERE r = 1
), pivoted AS (
  SELECT order_id, COUNT(*) AS fields_changed,
    bool_or(field_name = 'customer_id') AS has_customer_id, max(CASE WHEN field_name = 'customer_id' THEN new_value END) AS v_customer_id,
    bool_or(field_name = 'order_ts') AS has_order_ts, max(CASE WHEN field_name = 'order_ts' THEN new_value END) AS v_order_ts,
    bool_or(field_name = 'region') AS has_region, max(CASE WHEN field_name = 'region' THEN new_value END) AS v_region,
    bool_or(field_name = 'product_id') AS has_product_id, max(CASE WHEN field_name = 'product_id' THEN new_value END) AS v_product_id,
    bool_or(field_name = 'quantity') AS has_quantity, max(CASE WHEN field_name = 'quantity' THEN new_value END) AS v_quantity,
    bool_or(field_name = 'unit_price') AS has_unit_price, max(CASE WHEN field_name = 'unit_price' THEN new_value END) AS v_unit_price,
    bool_or(field_name = 'discount_amount') AS has_discount_amount, max(CASE WHEN field_name = 'discount_amount' THEN new_value END) AS v_discount_amount,
    bool_or(field_name = 'status') AS has_status, max(CASE WHEN field_name = 'status' THEN new_value END) AS v_status
  FROM winners GROUP BY order_id
), ts_parts AS (
  SELECT q.*, p.*,
    regexp_extract(trim(p.v_order_ts),
      '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$',
      ['d', 'hm', 'sec', 'zone']) AS g,
    regexp_full_match(trim(p.v_order_ts),
      '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$') AS g_ok
  FROM tagged q JOIN pivoted p ON q.order_id = p.order_id
  WHERE q.quality_status = 'FAIL'
), corrected AS (
  SELECT order_id, _source_file, fields_changed,
    CASE WHEN has_customer_id THEN v_customer_id ELSE customer_id END AS customer_id,
    CASE WHEN has_order_ts THEN
      CASE WHEN g_ok AND (g.hm = '' OR (substr(g.hm, 1, 2) <= '23' AND substr(g.hm, 4, 2) <= '59'))
                AND (g.sec = '' OR substr(g.sec, 2, 2) <= '59')
           THEN TRY_CAST(g.d || 'T' || coalesce(nullif(g.hm, ''), '00:00') || coalesce(nullif(g.sec, ''), ':00')
                         || coalesce(nullif(g.zone, ''), 'Z') AS TIMESTAMPTZ) END
      ELSE order_ts END AS order_ts,
    CASE WHEN has_region THEN upper(v_region) ELSE region END AS region,
    CASE WHEN has_product_id THEN v_product_id ELSE product_id END AS product_id,
    CASE WHEN has_quantity THEN
      CASE WHEN regexp_full_match(v_quantity, '[+-]?[0-9]+') THEN TRY_CAST(v_quantity AS INTEGER) END
      ELSE quantity END AS quantity,
    CASE WHEN has_unit_price THEN
      CASE WHEN regexp_full_match(v_unit_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(v_unit_price AS DOUBLE) END
      ELSE unit_price END AS unit_price,
    CASE WHEN has_discount_amount THEN
      coalesce(CASE WHEN regexp_full_match(v_discount_amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                    THEN TRY_CAST(v_discount_amount AS DOUBLE) END, 0.0)
      ELSE discount_amount END AS discount_amount,
    CASE WHEN has_status THEN upper(v_status) ELSE status END AS status
  FROM ts_parts
), flagged AS (
  SELECT *,
    COUNT(*) OVER (PARTITION BY order_id) > 1 OR order_id IN (SELECT order_id FROM passed) AS dup
  FROM corrected
), retagged AS (
  SELECT *,
    list_filter([
      CASE WHEN order_id IS NULL OR trim(order_id) = '' THEN 'NULL_ORDER_ID' END,
      CASE WHEN customer_id IS NULL THEN 'NULL_CUSTOMER_ID' END,
      CASE WHEN order_ts IS NULL THEN 'NULL_OR_INVALID_ORDER_TS' END,
      CASE WHEN region IS NULL THEN 'NULL_REGION' END,
      CASE WHEN product_id IS NULL THEN 'NULL_PRODUCT_ID' END,
      CASE WHEN quantity IS NULL THEN 'NULL_QUANTITY' END,
      CASE WHEN unit_price IS NULL THEN 'NULL_UNIT_PRICE' END,
      CASE WHEN quantity <= 0 THEN 'INVALID_QUANTITY' END,
      CASE WHEN unit_price < 0 THEN 'INVALID_UNIT_PRICE' END,
      CASE WHEN discount_amount < 0 THEN 'INVALID_DISCOUNT' END,
      CASE WHEN status IS NOT NULL AND status NOT IN ('CREATED', 'PAID', 'SHIPPED', 'CANCELLED', 'RETURNED')
           THEN 'INVALID_STATUS' END,
      CASE WHEN dup THEN 'DUPLICATE_ORDER_ID' END
    ], lambda x: x IS NOT NULL) AS reason_codes,
    quantity * unit_price - discount_amount AS raw_amount
  FROM flagged
)

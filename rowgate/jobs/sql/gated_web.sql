-- Shared CTEs (continuing scanned_web): web-channel rows standardized and the ones passing the order gate.
, parts AS (
  SELECT *,
    regexp_extract(trim(order_ts),
      '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$',
      ['d', 'hm', 'sec', 'zone']) AS p,
    regexp_full_match(trim(order_ts),
      '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$') AS ts_ok
  FROM scanned
), web_silver AS (
  SELECT order_id, customer_id,
    CASE WHEN ts_ok
          AND (p.hm = '' OR (substr(p.hm, 1, 2) <= '23' AND substr(p.hm, 4, 2) <= '59'))
          AND (p.sec = '' OR substr(p.sec, 2, 2) <= '59')
         THEN TRY_CAST(p.d || 'T' || coalesce(nullif(p.hm, ''), '00:00') || coalesce(nullif(p.sec, ''), ':00')
                       || coalesce(nullif(p.zone, ''), 'Z') AS TIMESTAMPTZ) END AS order_ts,
    upper(region) AS region, product_id,
    CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS quantity,
    unit_price, coalesce(discount_amount, 0.0) AS discount_amount, upper(status) AS status,
    COUNT(*) OVER (PARTITION BY order_id) > 1 AS dup
  FROM parts
), web_passed AS (
  SELECT *,
    CASE WHEN isnan(quantity * unit_price - discount_amount) THEN quantity * unit_price - discount_amount
         ELSE CAST(round(CAST(CAST(quantity * unit_price - discount_amount AS VARCHAR) AS DECIMAL(38, 9)), 2) AS DOUBLE)
    END AS order_amount,
    DATE '1970-01-01' + CAST(epoch_us(order_ts) // 86400000000 AS INTEGER) AS order_date
  FROM web_silver
  WHERE order_id IS NOT NULL AND trim(order_id) <> '' AND customer_id IS NOT NULL AND order_ts IS NOT NULL
    AND region IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
    AND quantity > 0 AND NOT unit_price < 0 AND NOT discount_amount < 0
    AND (status IS NULL OR status IN ('CREATED', 'PAID', 'SHIPPED', 'CANCELLED', 'RETURNED')) AND NOT dup
)

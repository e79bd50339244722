-- Shared CTEs: the order feed standardized (silver) and tagged with reason codes (tagged).
WITH parsed AS (
  SELECT *,
    regexp_extract(trim(order_ts),
      '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$',
      ['d', 'hm', 'sec', 'zone']) AS p,
    regexp_full_match(trim(order_ts),
      '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$') AS ts_ok
  FROM order_feed
),
silver AS (
  SELECT
    order_id,
    customer_id,
    CASE WHEN ts_ok
          AND (p.hm = '' OR (substr(p.hm, 1, 2) <= '23' AND substr(p.hm, 4, 2) <= '59'))
          AND (p.sec = '' OR substr(p.sec, 2, 2) <= '59')
         THEN TRY_CAST(p.d || 'T' || coalesce(nullif(p.hm, ''), '00:00') || coalesce(nullif(p.sec, ''), ':00')
                       || coalesce(nullif(p.zone, ''), 'Z') AS TIMESTAMPTZ) END AS order_ts,
    upper(region) AS region,
    product_id,
    CASE WHEN quantity BETWEEN -2147483648 AND 2147483647 THEN CAST(quantity AS INTEGER) END AS quantity,
    unit_price,
    coalesce(discount_amount, 0.0) AS discount_amount,
    upper(status) AS status,
    source_file AS _source_file,
    line_no,
    landed_at,
    promo_code,
    COUNT(*) OVER (PARTITION BY order_id) > 1 AS is_duplicate_order_id,
    COUNT(*) OVER (PARTITION BY epoch_us(landed_at) // 86400000000, order_id) > 1 AS duplicate_in_landing_day
  FROM parsed
),
tagged0 AS (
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
      CASE WHEN is_duplicate_order_id THEN 'DUPLICATE_ORDER_ID' END
    ], lambda x: x IS NOT NULL) AS reason_codes,
    quantity * unit_price - discount_amount AS raw_amount
  FROM silver
),
tagged AS (
  SELECT *,
    CASE WHEN len(reason_codes) = 0 THEN 'PASS' ELSE 'FAIL' END AS quality_status,
    CASE WHEN isnan(raw_amount) THEN raw_amount
         ELSE CAST(round(CAST(CAST(raw_amount AS VARCHAR) AS DECIMAL(38, 9)), 2) AS DOUBLE) END AS order_amount,
    DATE '1970-01-01' + CAST(epoch_us(order_ts) // 86400000000 AS INTEGER) AS order_date,
    DATE '1970-01-01' + CAST(epoch_us(landed_at) // 86400000000 AS INTEGER) AS landing_date
  FROM tagged0
),
passed AS (SELECT * FROM tagged WHERE quality_status = 'PASS')

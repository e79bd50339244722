-- Shared CTEs: invoice lines mapped onto the order contract and tagged with the order rules.
WITH mapped AS (
  SELECT invoice_no || '/' || stock_code AS order_id, CAST(customer_no AS VARCHAR) AS customer_id,
         CASE WHEN regexp_full_match(invoice_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
              THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END AS order_ts,
         upper(country) AS region, stock_code AS product_id,
         TRY_CAST(CASE WHEN starts_with(invoice_no, 'C') THEN abs(quantity) ELSE quantity END AS INTEGER) AS quantity,
         unit_price, 0.0 AS discount_amount,
         CASE WHEN starts_with(invoice_no, 'C') THEN 'CANCELLED' ELSE 'PAID' END AS status
  FROM invoice_lines
), inv_silver AS (
  SELECT *, COUNT(*) OVER (PARTITION BY order_id) > 1 AS is_duplicate_order_id FROM mapped
), inv_tagged AS (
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
    CASE WHEN isnan(quantity * unit_price - discount_amount) THEN quantity * unit_price - discount_amount
         ELSE CAST(round(CAST(CAST(quantity * unit_price - discount_amount AS VARCHAR) AS DECIMAL(38, 9)), 2) AS DOUBLE)
    END AS order_amount,
    CAST(order_ts AS DATE) AS order_date
  FROM inv_silver
)

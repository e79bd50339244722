-- The latest landed version of every non-blank order id, with the number of rows carrying it.
WITH f AS (SELECT * FROM order_feed WHERE order_id IS NOT NULL AND trim(order_id) <> ''),
r AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn,
         COUNT(*) OVER (PARTITION BY order_id) AS versions
  FROM f
)
SELECT order_id, customer_id, order_ts, region, product_id, quantity, unit_price, discount_amount, status, promo_code,
       source_file, line_no, landed_at, CAST(versions AS BIGINT) AS versions
FROM r WHERE rn = 1

-- uses: gated_orders
-- Every rejected line once, with its raw values, reasons and number of deliveries.
, rejected AS (
  SELECT _source_file AS source_file, line_no, any_value(reason_codes) AS reason_codes, COUNT(*) AS deliveries
  FROM tagged WHERE quality_status = 'FAIL' GROUP BY ALL
)
SELECT DISTINCT f.source_file, f.line_no, f.order_id, f.customer_id, f.order_ts, f.region, f.product_id, f.quantity, f.unit_price,
       f.discount_amount, f.status, f.promo_code, r.reason_codes, r.deliveries
FROM order_feed f JOIN rejected r USING (source_file, line_no)

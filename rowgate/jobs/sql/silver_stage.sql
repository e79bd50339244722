-- uses: gated_orders
-- Every order row conformed to the typed contract, with the duplicate flag.
SELECT order_id, customer_id, order_ts, region, product_id, quantity, unit_price, discount_amount, status, _source_file,
       TIMESTAMPTZ '2026-07-01 00:00:00+00' AS _ingestion_ts, is_duplicate_order_id
FROM silver

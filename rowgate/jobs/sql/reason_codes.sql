-- uses: gated_orders
-- Every standardized order with its reason codes, status and net amount.
SELECT order_id, customer_id, order_ts, region, product_id, quantity, unit_price, discount_amount, status, _source_file,
       TIMESTAMPTZ '2026-07-01 00:00:00+00' AS _ingestion_ts, is_duplicate_order_id, reason_codes, quality_status,
       order_amount
FROM tagged

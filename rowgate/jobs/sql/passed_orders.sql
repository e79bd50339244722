-- uses: gated_orders
-- The orders that break no rule, with all their columns.
SELECT order_id, customer_id, order_ts, region, product_id, quantity, unit_price, discount_amount, status, _source_file,
       TIMESTAMPTZ '2026-07-01 00:00:00+00' AS _ingestion_ts, is_duplicate_order_id, reason_codes, quality_status,
       order_amount
FROM tagged WHERE quality_status = 'PASS'

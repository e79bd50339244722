-- uses: gated_orders
-- The orders that break a rule, with their codes, the run id and the quarantine time.
SELECT order_id, customer_id, order_ts, region, product_id, quantity, unit_price, discount_amount, status, _source_file,
       TIMESTAMPTZ '2026-07-01 00:00:00+00' AS _ingestion_ts, is_duplicate_order_id, reason_codes, quality_status,
       order_amount, '20260701000000' AS pipeline_run_id, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS quarantined_at
FROM tagged WHERE quality_status = 'FAIL'

-- The order feed with its lineage columns, every row and column unchanged.
SELECT *, source_file AS _source_file, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS _ingestion_ts,
       'retail_orders' AS _source_system
FROM order_feed

-- uses: gated_orders, reprocessed
-- Quarantined orders with their winning corrections applied, gated again.
SELECT order_id, _source_file, CAST(fields_changed AS BIGINT) AS fields_changed, reason_codes,
       CASE WHEN len(reason_codes) = 0 THEN 'PASS' ELSE 'FAIL' END AS quality_status,
       CASE WHEN isnan(raw_amount) THEN raw_amount
            ELSE CAST(round(CAST(CAST(raw_amount AS VARCHAR) AS DECIMAL(38, 9)), 2) AS DOUBLE) END AS order_amount
FROM retagged

-- uses: gated_orders, order_schema_checks
-- Schema checks of the raw feed against the raw contract and of silver against the typed contract.
SELECT check_type, status, column_name, actual_type, expected_type, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS checked_at
FROM layer_checks

-- Nulls, blanks, NaNs, distinct values and range of every raw order column.
SELECT 'order_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(order_id) AS BIGINT) AS nulls,
       CAST(count_if(regexp_full_match(order_id, '\s*')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS distinct_values,
       CAST(min(order_id) AS VARCHAR) AS min_value, CAST(max(order_id) AS VARCHAR) AS max_value
FROM order_feed
UNION ALL
SELECT 'customer_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(customer_id) AS BIGINT) AS nulls,
       CAST(count_if(regexp_full_match(customer_id, '\s*')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS distinct_values,
       CAST(min(customer_id) AS VARCHAR) AS min_value, CAST(max(customer_id) AS VARCHAR) AS max_value
FROM order_feed
UNION ALL
SELECT 'order_ts' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(order_ts) AS BIGINT) AS nulls,
       CAST(count_if(regexp_full_match(order_ts, '\s*')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans, CAST(COUNT(DISTINCT order_ts) AS BIGINT) AS distinct_values,
       CAST(min(order_ts) AS VARCHAR) AS min_value, CAST(max(order_ts) AS VARCHAR) AS max_value
FROM order_feed
UNION ALL
SELECT 'region' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(region) AS BIGINT) AS nulls,
       CAST(count_if(regexp_full_match(region, '\s*')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans, CAST(COUNT(DISTINCT region) AS BIGINT) AS distinct_values,
       CAST(min(region) AS VARCHAR) AS min_value, CAST(max(region) AS VARCHAR) AS max_value
FROM order_feed
UNION ALL
SELECT 'product_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(product_id) AS BIGINT) AS nulls,
       CAST(count_if(regexp_full_match(product_id, '\s*')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans, CAST(COUNT(DISTINCT product_id) AS BIGINT) AS distinct_values,
       CAST(min(product_id) AS VARCHAR) AS min_value, CAST(max(product_id) AS VARCHAR) AS max_value
FROM order_feed
UNION ALL
SELECT 'quantity' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(quantity) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans, CAST(COUNT(DISTINCT quantity) AS BIGINT) AS distinct_values,
       CAST(min(quantity) AS VARCHAR) AS min_value, CAST(max(quantity) AS VARCHAR) AS max_value
FROM order_feed
UNION ALL
SELECT 'unit_price' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(unit_price) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS blanks, CAST(count_if(isnan(unit_price)) AS BIGINT) AS nans, CAST(COUNT(DISTINCT unit_price) AS BIGINT) AS distinct_values,
       CAST(min(CASE WHEN NOT isnan(unit_price) THEN unit_price END) AS VARCHAR) AS min_value, CAST(max(CASE WHEN NOT isnan(unit_price) THEN unit_price END) AS VARCHAR) AS max_value
FROM order_feed
UNION ALL
SELECT 'discount_amount' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(discount_amount) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS blanks, CAST(count_if(isnan(discount_amount)) AS BIGINT) AS nans, CAST(COUNT(DISTINCT discount_amount) AS BIGINT) AS distinct_values,
       CAST(min(CASE WHEN NOT isnan(discount_amount) THEN discount_amount END) AS VARCHAR) AS min_value, CAST(max(CASE WHEN NOT isnan(discount_amount) THEN discount_amount END) AS VARCHAR) AS max_value
FROM order_feed
UNION ALL
SELECT 'status' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(status) AS BIGINT) AS nulls,
       CAST(count_if(regexp_full_match(status, '\s*')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans, CAST(COUNT(DISTINCT status) AS BIGINT) AS distinct_values,
       CAST(min(status) AS VARCHAR) AS min_value, CAST(max(status) AS VARCHAR) AS max_value
FROM order_feed
UNION ALL
SELECT 'promo_code' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(promo_code) AS BIGINT) AS nulls,
       CAST(count_if(regexp_full_match(promo_code, '\s*')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans, CAST(COUNT(DISTINCT promo_code) AS BIGINT) AS distinct_values,
       CAST(min(promo_code) AS VARCHAR) AS min_value, CAST(max(promo_code) AS VARCHAR) AS max_value
FROM order_feed
UNION ALL
SELECT 'source_file' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(source_file) AS BIGINT) AS nulls,
       CAST(count_if(regexp_full_match(source_file, '\s*')) AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans, CAST(COUNT(DISTINCT source_file) AS BIGINT) AS distinct_values,
       CAST(min(source_file) AS VARCHAR) AS min_value, CAST(max(source_file) AS VARCHAR) AS max_value
FROM order_feed
UNION ALL
SELECT 'line_no' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(line_no) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans, CAST(COUNT(DISTINCT line_no) AS BIGINT) AS distinct_values,
       CAST(min(line_no) AS VARCHAR) AS min_value, CAST(max(line_no) AS VARCHAR) AS max_value
FROM order_feed
UNION ALL
SELECT 'landed_at' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(landed_at) AS BIGINT) AS nulls,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS nans, CAST(COUNT(DISTINCT landed_at) AS BIGINT) AS distinct_values,
       strftime(timezone('UTC', min(landed_at)), '%Y-%m-%dT%H:%M:%S.%fZ') AS min_value, strftime(timezone('UTC', max(landed_at)), '%Y-%m-%dT%H:%M:%S.%fZ') AS max_value
FROM order_feed

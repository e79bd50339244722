-- Per order id on two or more rows: rows, distinct versions, files and the landing span.
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT {'a': order_id, 'b': customer_id, 'c': order_ts, 'd': region, 'e': product_id, 'f': quantity,
                             'g': unit_price, 'h': discount_amount, 'i': status, 'j': promo_code}) AS BIGINT) AS versions,
       CAST(COUNT(DISTINCT source_file) AS BIGINT) AS files, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM order_feed GROUP BY order_id HAVING COUNT(*) > 1

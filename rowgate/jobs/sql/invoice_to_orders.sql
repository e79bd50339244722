-- uses: gated_invoices
-- Invoice lines mapped onto the order contract, one order row per line.
SELECT order_id, customer_id, order_ts, region, product_id, quantity, unit_price, discount_amount, status,
       'invoice_lines' AS _source_file, is_duplicate_order_id
FROM inv_silver

-- uses: gated_invoices
-- Daily orders, rounded net revenue and customers of the invoice lines that pass the gate.
SELECT order_date, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count, round(SUM(order_amount), 2) AS gross_revenue,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS active_customers
FROM inv_tagged WHERE len(reason_codes) = 0 GROUP BY order_date

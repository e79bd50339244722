-- uses: gated_orders
-- Per customer: rows, failed rows, failure share and rounded passed revenue.
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS rows, CAST(count_if(quality_status = 'FAIL') AS BIGINT) AS failed_rows,
       count_if(quality_status = 'FAIL') / COUNT(*) AS fail_share,
       coalesce(round(SUM(CASE WHEN quality_status = 'PASS' THEN order_amount END), 2), 0.0) AS passed_revenue
FROM tagged WHERE customer_id IS NOT NULL GROUP BY customer_id

-- uses: gated_orders, reprocessed
-- Orders and net revenue per region before and after the orders that corrections release.
, known AS (
  SELECT region, order_amount, FALSE AS released FROM passed
  UNION ALL
  SELECT region, CASE WHEN isnan(raw_amount) THEN raw_amount
         ELSE CAST(round(CAST(CAST(raw_amount AS VARCHAR) AS DECIMAL(38, 9)), 2) AS DOUBLE) END, TRUE
  FROM retagged WHERE len(reason_codes) = 0
)
SELECT region, CAST(count_if(NOT released) AS BIGINT) AS order_count_before, CAST(COUNT(*) AS BIGINT) AS order_count_after,
       coalesce(round(SUM(order_amount) FILTER (NOT released), 2), 0.0) AS gross_revenue_before,
       round(SUM(order_amount), 2) AS gross_revenue_after
FROM known GROUP BY region

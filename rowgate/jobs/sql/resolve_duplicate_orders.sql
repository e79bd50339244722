-- uses: gated_orders
-- The latest landed version of every order that was sent repeatedly, judged alone.
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, _source_file DESC, line_no DESC) AS place,
         COUNT(*) OVER (PARTITION BY order_id) AS versions,
         list_filter(reason_codes, lambda c: c <> 'DUPLICATE_ORDER_ID') AS own_codes
  FROM tagged WHERE order_id IS NOT NULL AND trim(order_id) <> ''
)
SELECT order_id, versions, _source_file AS source_file, line_no, own_codes AS reason_codes,
       CASE WHEN own_codes = [] THEN 'PASS' ELSE 'FAIL' END AS quality_status, order_amount
FROM ranked WHERE place = 1 AND versions > 1

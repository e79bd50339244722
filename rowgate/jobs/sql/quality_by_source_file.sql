-- uses: gated_orders
-- Per landed file: rows, failed rows, pass rate and the most frequent reason code.
, per_code AS (
  SELECT _source_file, code, COUNT(*) AS n,
         list_position(['NULL_ORDER_ID', 'NULL_CUSTOMER_ID', 'NULL_OR_INVALID_ORDER_TS', 'NULL_REGION', 'NULL_PRODUCT_ID',
                        'NULL_QUANTITY', 'NULL_UNIT_PRICE', 'INVALID_QUANTITY', 'INVALID_UNIT_PRICE', 'INVALID_DISCOUNT',
                        'INVALID_STATUS', 'DUPLICATE_ORDER_ID'], code) AS pos
  FROM (SELECT _source_file, unnest(reason_codes) AS code FROM tagged) GROUP BY _source_file, code
), top AS (
  SELECT _source_file, arg_max(code, n * 100 - pos) AS top_reason FROM per_code GROUP BY _source_file
)
SELECT t._source_file AS source_file, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(count_if(quality_status = 'FAIL') AS BIGINT) AS failed_rows,
       (COUNT(*) - count_if(quality_status = 'FAIL')) / COUNT(*) AS pass_rate, any_value(top.top_reason) AS top_reason
FROM tagged t LEFT JOIN top ON t._source_file = top._source_file GROUP BY t._source_file

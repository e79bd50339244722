-- Shared CTEs: web-channel lines parsed into the order fields (blank lines dropped, broken lines kept).
WITH lines AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS valid
  FROM order_json_lines WHERE NOT regexp_full_match(body, '\s*')
),
scanned AS (
  SELECT
    CASE WHEN valid THEN json_extract_string(body, '$.order_id') END AS order_id,
    CASE WHEN valid THEN json_extract_string(body, '$.customer_id') END AS customer_id,
    CASE WHEN valid THEN json_extract_string(body, '$.order_ts') END AS order_ts,
    CASE WHEN valid THEN json_extract_string(body, '$.region') END AS region,
    CASE WHEN valid THEN json_extract_string(body, '$.product_id') END AS product_id,
    CASE WHEN valid THEN json_extract_string(body, '$.quantity') END AS quantity,
    CASE WHEN valid AND json_type(body, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(body, '$.unit_price') AS DOUBLE) END AS unit_price,
    CASE WHEN valid AND json_type(body, '$.discount_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(body, '$.discount_amount') AS DOUBLE) END AS discount_amount,
    CASE WHEN valid THEN json_extract_string(body, '$.status') END AS status,
    CASE WHEN valid THEN json_extract_string(body, '$.promo_code') END AS promo_code,
    CASE WHEN valid THEN json_extract_string(body, '$.channel') END AS channel,
    CASE WHEN NOT valid THEN body END AS _corrupt_record,
    source_file AS _source_file,
    line_no
  FROM lines
)

-- uses: gated_orders
-- Pairs of reason codes firing on the same row, in rule order, with the share of the first code's rows.
, coded AS (SELECT row_number() OVER () AS rid, reason_codes FROM tagged WHERE len(reason_codes) > 1),
pairs AS (
  SELECT a.code AS reason_a, b.code AS reason_b
  FROM (SELECT rid, unnest(reason_codes) AS code, generate_subscripts(reason_codes, 1) AS i FROM coded) a
  JOIN (SELECT rid, unnest(reason_codes) AS code, generate_subscripts(reason_codes, 1) AS i FROM coded) b
    ON a.rid = b.rid AND a.i < b.i
), singles AS (SELECT code, COUNT(*) AS n FROM (SELECT unnest(reason_codes) AS code FROM tagged) GROUP BY code)
SELECT reason_a, reason_b, CAST(COUNT(*) AS BIGINT) AS rows, COUNT(*) / any_value(s.n) AS share_of_a
FROM pairs JOIN singles s ON s.code = reason_a GROUP BY reason_a, reason_b

-- Failures per rule of the line-item contract, plus row_quality.
WITH flagged AS (
  SELECT *, COUNT(*) OVER (PARTITION BY l_orderkey, l_linenumber) > 1 AS dup FROM lineitem
), coded AS (
  SELECT list_filter([
    CASE WHEN l_orderkey IS NULL THEN 'NULL_ORDER_KEY' END,
    CASE WHEN l_partkey IS NULL THEN 'NULL_PART_KEY' END,
    CASE WHEN l_suppkey IS NULL THEN 'NULL_SUPP_KEY' END,
    CASE WHEN l_shipdate IS NULL THEN 'NULL_SHIP_DATE' END,
    CASE WHEN l_quantity <= 0 THEN 'INVALID_QUANTITY' END,
    CASE WHEN l_extendedprice < 0 THEN 'INVALID_PRICE' END,
    CASE WHEN l_discount < 0 OR l_discount > 1 THEN 'INVALID_DISCOUNT' END,
    CASE WHEN dup THEN 'DUPLICATE_LINE' END], lambda x: x IS NOT NULL) AS codes FROM flagged
), totals AS (
  SELECT COUNT(*) AS n, count_if(len(codes) > 0) AS failed FROM coded
)
SELECT 'row_quality' AS check_type, CAST(n AS BIGINT) AS records_checked, CAST(failed AS BIGINT) AS failure_count,
       coalesce((n - failed) / nullif(n, 0), 1.0) AS pass_rate FROM totals
UNION ALL
SELECT code, CAST(any_value(t.n) AS BIGINT), CAST(COUNT(*) AS BIGINT), coalesce((any_value(t.n) - any_value(t.failed)) / nullif(any_value(t.n), 0), 1.0)
FROM (SELECT unnest(codes) AS code FROM coded), totals t GROUP BY code

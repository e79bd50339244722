-- Failures per rule of the event contract, plus row_quality.
WITH flagged AS (
  SELECT *, COUNT(*) OVER (PARTITION BY event_id) > 1 AS dup FROM events
), coded AS (
  SELECT list_filter([
    CASE WHEN ts IS NULL THEN 'NULL_TS' END,
    CASE WHEN user_id IS NULL THEN 'NULL_USER_ID' END,
    CASE WHEN event_type IS NULL THEN 'NULL_EVENT_TYPE' END,
    CASE WHEN trim(event_type) = '' THEN 'BLANK_EVENT_TYPE' END,
    CASE WHEN props IS NOT NULL AND NOT (CASE WHEN json_valid(props) THEN json_type(props) = 'OBJECT' ELSE false END)
         THEN 'INVALID_PROPS' END,
    CASE WHEN dup THEN 'DUPLICATE_EVENT_ID' END], lambda x: x IS NOT NULL) AS codes FROM flagged
), totals AS (
  SELECT COUNT(*) AS n, count_if(len(codes) > 0) AS failed FROM coded
)
SELECT 'row_quality' AS check_type, CAST(n AS BIGINT) AS records_checked, CAST(failed AS BIGINT) AS failure_count,
       coalesce((n - failed) / nullif(n, 0), 1.0) AS pass_rate FROM totals
UNION ALL
SELECT code, CAST(any_value(t.n) AS BIGINT), CAST(COUNT(*) AS BIGINT), coalesce((any_value(t.n) - any_value(t.failed)) / nullif(any_value(t.n), 0), 1.0)
FROM (SELECT unnest(codes) AS code FROM coded), totals t GROUP BY code

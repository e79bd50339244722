-- uses: gated_invoices
-- Failures per reason code of the order gate on mapped invoice lines, plus row_quality.
, totals AS (SELECT COUNT(*) AS n, count_if(len(reason_codes) > 0) AS failed FROM inv_tagged)
SELECT 'row_quality' AS check_type, CAST(n AS BIGINT) AS records_checked, CAST(failed AS BIGINT) AS failure_count,
       coalesce((n - failed) / nullif(n, 0), 1.0) AS pass_rate FROM totals
UNION ALL
SELECT code, CAST(any_value(t.n) AS BIGINT), CAST(COUNT(*) AS BIGINT), coalesce((any_value(t.n) - any_value(t.failed)) / nullif(any_value(t.n), 0), 1.0)
FROM (SELECT unnest(reason_codes) AS code FROM inv_tagged), totals t GROUP BY code

-- uses: gated_orders
-- Gate results per producer schema version of the landed files.
SELECT m.schema_version, CAST(COUNT(DISTINCT t._source_file) AS BIGINT) AS files, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(count_if(t.quality_status = 'FAIL') AS BIGINT) AS failed_rows,
       count_if(t.quality_status = 'PASS') / COUNT(*) AS pass_rate
FROM tagged t LEFT JOIN file_manifest m ON t._source_file = m.source_file
GROUP BY m.schema_version

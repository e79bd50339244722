-- uses: web_schema_drift
-- Per producer schema version: the drift of its web-channel files.
, landed AS (
  SELECT f.source_file, m.schema_version
  FROM (SELECT DISTINCT source_file FROM order_json_lines) f LEFT JOIN file_manifest m USING (source_file)
)
SELECT l.schema_version, d.drift_kind, d.column_name, COUNT(*) AS files, CAST(SUM(d.lines) AS BIGINT) AS lines,
       (SELECT COUNT(*) FROM landed v WHERE v.schema_version IS NOT DISTINCT FROM l.schema_version) AS version_files
FROM drift d JOIN landed l USING (source_file)
GROUP BY l.schema_version, d.drift_kind, d.column_name

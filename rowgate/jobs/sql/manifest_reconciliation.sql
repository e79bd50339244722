-- Declared against received lines per file, with missing and unlisted files.
WITH landed AS (
  SELECT source_file, line_no, 'orders' AS ch FROM order_feed
  UNION ALL SELECT source_file, line_no, 'web' FROM order_json_lines
), received AS (
  SELECT source_file, COUNT(DISTINCT line_no) AS received_lines, COUNT(*) AS received_rows, min(ch) AS ch
  FROM landed GROUP BY source_file
)
SELECT coalesce(m.source_file, r.source_file) AS source_file, coalesce(m.channel, r.ch) AS channel,
       CAST(m.declared_rows AS BIGINT) AS declared_rows, CAST(coalesce(r.received_lines, 0) AS BIGINT) AS received_lines,
       CAST(coalesce(r.received_rows, 0) AS BIGINT) AS received_rows,
       CASE WHEN r.source_file IS NULL THEN 'MISSING_FILE' WHEN m.source_file IS NULL THEN 'UNLISTED_FILE'
            WHEN m.declared_rows <> r.received_lines THEN 'COUNT_MISMATCH' ELSE 'OK' END AS status
FROM file_manifest m FULL OUTER JOIN received r ON m.source_file = r.source_file

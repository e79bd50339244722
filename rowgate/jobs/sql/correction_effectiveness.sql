-- uses: gated_orders, reprocessed
-- Per steward team: corrections applied to a reprocessed row, and those rows by their new result.
, hits AS (
  SELECT w.corrected_by, w.order_id, w.field_name FROM winners w WHERE w.order_id IN (SELECT order_id FROM retagged)
), team_rows AS (
  SELECT t.corrected_by, len(r.reason_codes) = 0 AS released
  FROM retagged r JOIN (SELECT DISTINCT corrected_by, order_id FROM hits) t ON r.order_id = t.order_id
)
SELECT c.corrected_by,
       CAST((SELECT COUNT(*) FROM hits h WHERE h.corrected_by = c.corrected_by) AS BIGINT) AS corrections_applied,
       CAST((SELECT COUNT(*) FROM team_rows t WHERE t.corrected_by = c.corrected_by AND released) AS BIGINT) AS rows_released,
       CAST((SELECT COUNT(*) FROM team_rows t WHERE t.corrected_by = c.corrected_by AND NOT released) AS BIGINT) AS rows_failing
FROM (SELECT DISTINCT corrected_by FROM order_corrections) c

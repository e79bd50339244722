-- Stored quality metrics, newest metric date first, then by check type.
SELECT
  metric_date,
  check_type,
  status,
  failure_count,
  pass_rate
FROM quality_metrics_summary
ORDER BY metric_date DESC, check_type

-- The audit history followed by the statistics of every source and date that could be counted.
SELECT source_name, NULL::DATE AS run_date, row_count, null_count, logged_at FROM audit_history
UNION ALL
SELECT source_name, run_date, row_count, null_count, if(status = 'passed', '2026-04-05T00:00:00', NULL)
FROM ingestion_validation_run
WHERE status IN ('passed', 'empty')

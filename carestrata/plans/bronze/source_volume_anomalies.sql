-- Each passed run against the median of the source's passed runs in the seven days before.
WITH compared AS (
    SELECT source_name, run_date, row_count,
           if(count(*) OVER earlier >= 3, median(row_count::DOUBLE) OVER earlier, NULL) AS usual_rows
    FROM ingestion_validation_run
    WHERE status = 'passed'
    WINDOW earlier AS (
        PARTITION BY source_name ORDER BY run_date
        RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT *, CASE WHEN usual_rows IS NULL THEN 'no_history' WHEN row_count < usual_rows / 2 THEN 'low'
               WHEN row_count > usual_rows * 2 THEN 'high' ELSE 'usual' END AS finding
FROM compared

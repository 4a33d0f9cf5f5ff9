-- Each trial's first status and every change of it.
WITH reports AS (
    SELECT *, coalesce(status, 'Unknown') AS to_status,
           lag(coalesce(status, 'Unknown')) OVER (PARTITION BY nct_id ORDER BY recency DESC) AS from_status
    FROM study_versions
    WHERE nct_id IS NOT NULL
)
SELECT nct_id, (row_number() OVER (PARTITION BY nct_id ORDER BY recency DESC))::INTEGER AS change_no,
       from_status, to_status, received_at AS changed_at
FROM reports
WHERE to_status IS DISTINCT FROM from_status

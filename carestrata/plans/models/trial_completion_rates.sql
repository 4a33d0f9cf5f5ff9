-- Staged trials by status and start year.
SELECT 'Unknown' AS status, year(started_on) AS trial_year, count(nct_id) AS trial_count
FROM dated_trials
WHERE started_on IS NOT NULL
GROUP BY ALL

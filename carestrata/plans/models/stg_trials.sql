-- Silver trials with a typed start date and no status.
SELECT nct_id, start_date AS start_date_raw, started_on AS start_date, 'Unknown' AS status FROM dated_trials

-- Each delivered status's share of the trials that started in a year.
WITH counts AS (
    SELECT year(started_on) AS trial_year, coalesce(status, 'Unknown') AS status, count(*) AS trial_count
    FROM dated_trials
    WHERE nct_id IS NOT NULL AND started_on IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(trial_count) OVER (PARTITION BY trial_year))::BIGINT AS year_total, trial_count / year_total AS share
FROM counts

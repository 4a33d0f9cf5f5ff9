-- How each model is kept, and its number of rows.
SELECT * FROM (VALUES
    ('stg_patients', 'view', (SELECT count(*) FROM stg_patients)),
    ('stg_claims', 'view', (SELECT count(*) FROM stg_claims)),
    ('stg_trials', 'view', (SELECT count(*) FROM stg_trials)),
    ('patient_cohort_summary', 'view', (SELECT count(*) FROM patient_cohort_summary)),
    ('trial_completion_rates', 'view', (SELECT count(*) FROM trial_completion_rates)),
    ('starter_first', 'table', 2),
    ('starter_second', 'view', 1)
) AS models (model_name, materialized, row_count)

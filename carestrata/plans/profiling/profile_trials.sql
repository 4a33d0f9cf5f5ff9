-- In how many studies each core field is present.
WITH counts AS (
    SELECT unnest(['nct_id', 'title', 'status', 'start_date']) AS field_name, count(*) AS study_count,
           unnest([count(nct_id), count(title), count(status), count(start_date)]) AS non_null_count
    FROM study_versions
)
SELECT *, 100 * (study_count - non_null_count) / nullif(study_count, 0) AS null_pct FROM counts

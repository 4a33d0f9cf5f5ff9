-- Whether a table with a fixed schema takes each claims file.
WITH judged AS (
    SELECT file_id, CASE
        WHEN len(records) = 0 THEN 'no_records'
        WHEN header_collision THEN 'header_collision'
        WHEN NOT list_has_all(['facility_id', 'facility_name', 'state', 'period', 'claim_type',
                               'avg_spndg_per_ep_hospital', 'avg_spndg_per_ep_state', 'avg_spndg_per_ep_national',
                               'episode_count', 'footnote', 'share_of_spndg_%'], names) THEN 'unknown_column'
        WHEN file_id IN (SELECT file_id FROM claim_files_read WHERE facility_id IS NULL) THEN 'null_key'
        ELSE 'appended' END AS outcome, len(records) AS record_count
    FROM files_as_csv
    WHERE table_name = 'claim_files'
)
SELECT *, if(outcome = 'appended', record_count, 0) AS rows_appended FROM judged

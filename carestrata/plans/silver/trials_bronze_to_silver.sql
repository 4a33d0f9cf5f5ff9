-- The latest study of each trial.
SELECT nct_id, title, status, start_date, received_at AS ingestion_timestamp FROM study_versions WHERE recency = 1

-- Files, input rows and silver rows of each delivery date taken by itself.
WITH files AS (
    SELECT drop_date AS run_date, if(table_name = 'claim_files', 'hospital_claims', 'patients') AS table_name,
           count(*) AS file_count
    FROM landed_files
    WHERE table_name <> 'trial_documents'
    GROUP BY ALL
), inputs AS (
    SELECT drop_date AS run_date, 'hospital_claims' AS table_name, standardized_date AS dated, row_number() OVER (
        PARTITION BY drop_date, facility_id ORDER BY received_at DESC, file_id DESC, record_no DESC) AS recency
    FROM typed_claims
    WHERE origin = 'file'
    UNION ALL
    SELECT drop_date, 'patients', birth_date, row_number() OVER (
        PARTITION BY drop_date, patient_id ORDER BY received_at DESC, file_id DESC, position DESC)
    FROM patient_versions
), runs AS (
    SELECT DISTINCT run_date, unnest(['hospital_claims', 'patients']) AS table_name FROM files
)
SELECT run_date, table_name, coalesce(file_count, 0) AS file_count, count(recency) AS input_rows,
       count(*) FILTER (recency = 1) AS silver_rows, count(*) FILTER (recency = 1 AND dated IS NULL) AS undated_rows,
       if(files.file_count IS NULL, 'missing', 'done') AS status
FROM runs LEFT JOIN files USING (run_date, table_name) LEFT JOIN inputs USING (run_date, table_name)
GROUP BY ALL

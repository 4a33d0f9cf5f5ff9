-- The rows of silver and gold after each run, from all files merged so far, and the keys that the run changed.
WITH runs AS (
    SELECT DATE '2026-03-28' AS run_date UNION SELECT drop_date FROM landed_files WHERE drop_date > DATE '2026-03-28'
), accepted AS (
    SELECT DISTINCT greatest(run_date, DATE '2026-03-28') AS merged_on, source_format, table_name, file_id
    FROM ingestion_validation_run JOIN source_registry USING (source_name)
    JOIN landed_files ON starts_with(file_path, replace(path_template, '{{ ds }}', run_date::VARCHAR))
    WHERE status = 'passed' AND greatest(drop_date, DATE '2026-03-28') = greatest(run_date, DATE '2026-03-28')
), items AS (
    SELECT merged_on, source_format, received_at, file_id,
           generate_subscripts(if(source_format = 'json', studies, entries), 1) AS position,
           unnest(if(source_format = 'json', studies, entries)) AS item
    FROM files_as_json JOIN accepted USING (table_name, file_id)
), delivered AS (
    SELECT 'hospital_claims' AS target, merged_on, received_at, file_id, record_no AS position,
           nullif(cells[list_position(names, 'facility_id')], '') AS id, NULL AS date_text, NULL AS gender
    FROM csv_records JOIN accepted USING (table_name, file_id)
    WHERE source_format = 'csv'
    UNION ALL
    SELECT 'patients', merged_on, received_at, file_id, position, item ->> '$.resource.id',
           item ->> '$.resource.birthDate', item ->> '$.resource.gender'
    FROM items
    WHERE source_format = 'fhir_json' AND (item ->> '$.resource.resourceType') = 'Patient'
    UNION ALL
    SELECT 'clinical_trials', merged_on, received_at, file_id, position,
           item ->> '$.protocolSection.identificationModule.nctId',
           item ->> '$.protocolSection.statusModule.startDateStruct.date', NULL
    FROM items
    WHERE source_format = 'json'
), held AS (
    SELECT *, min(merged_on) OVER (PARTITION BY run_date, target, id) AS known_since,
           year(CASE WHEN regexp_full_match(date_text, ' *\d{4}-\d\d?-\d\d? *')
                     THEN try_strptime(trim(date_text), '%Y-%m-%d')
                     WHEN target = 'clinical_trials'
                          AND regexp_full_match(date_text, ' *(\d{4}-\d\d?|[A-Za-z]+ \d{4}) *')
                     THEN try_strptime(trim(date_text), ['%Y-%m', '%B %Y']) END) AS year
    FROM runs JOIN delivered ON merged_on <= run_date
    QUALIFY row_number() OVER (
        PARTITION BY run_date, target, id ORDER BY received_at DESC, file_id DESC, position DESC) = 1
), silver AS (
    SELECT run_date, target AS table_name, count(merged_on) AS row_count,
           count(*) FILTER (known_since = run_date) AS inserted,
           count(*) FILTER (known_since < run_date AND merged_on = run_date) AS replaced
    FROM (SELECT run_date, unnest(['hospital_claims', 'patients', 'clinical_trials']) AS target FROM runs)
    LEFT JOIN held USING (run_date, target)
    GROUP BY ALL
), gold AS (
    SELECT run_date,
           count(DISTINCT (CASE WHEN 2026 - year <= 17 THEN 1 WHEN 2026 - year <= 35 THEN 2
                                WHEN 2026 - year <= 65 THEN 3 ELSE 4 END, gender))
               FILTER (target = 'patients') AS cohorts,
           count(DISTINCT year) FILTER (target = 'clinical_trials') AS trial_years,
           count(*) FILTER (target = 'hospital_claims'
                            AND ('0x' || md5(id)[:8])::BIGINT % 10 BETWEEN 1 AND row_count) AS bridged
    FROM silver LEFT JOIN held USING (run_date)
    WHERE table_name = 'patients'
    GROUP BY ALL
)
SELECT * FROM silver
UNION ALL
SELECT run_date, unnest(['patient_cohort_summary', 'trial_completion_rates', 'patient_claims_view']),
       unnest([cohorts, trial_years, bridged]), NULL, NULL
FROM gold

-- Files, records, missing cells and the verdict for each source and delivery date.
WITH gaps AS (
    SELECT table_name, file_id, count(*) AS missing_cells FROM csv_cells WHERE is_missing GROUP BY ALL
), files AS (
    SELECT c.file_path, len(c.records) AS records, len(j.entries) AS entries, len(j.studies) AS studies,
           coalesce(missing_cells, 0) AS missing_cells
    FROM files_as_csv c JOIN files_as_json j USING (table_name, file_id) LEFT JOIN gaps USING (table_name, file_id)
), runs AS (
    SELECT *, unnest((SELECT list(DISTINCT drop_date) FROM landed_files)) AS run_date FROM source_registry
), totals AS (
    SELECT source_name, run_date, count(file_path) AS file_count,
           sum(CASE source_format WHEN 'csv' THEN records WHEN 'json' THEN studies
                                  WHEN 'fhir_json' THEN entries END)::BIGINT AS row_count,
           sum(CASE WHEN source_format = 'csv' THEN missing_cells
                    WHEN source_format IN ('json', 'fhir_json') AND file_path IS NOT NULL THEN 0
               END)::BIGINT AS null_count
    FROM runs LEFT JOIN files ON starts_with(file_path, replace(path_template, '{{ ds }}', run_date::VARCHAR))
    GROUP BY ALL
)
SELECT *, CASE WHEN file_count = 0 THEN 'missing' WHEN row_count IS NULL THEN 'unknown_format'
               WHEN row_count = 0 THEN 'empty' ELSE 'passed' END AS status
FROM totals

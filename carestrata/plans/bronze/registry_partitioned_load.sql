-- Each source's records, counted by the value that the registry partitions them by.
WITH owned AS (
    SELECT source_name, source_format, partition_by, table_name, file_id,
           lower(regexp_replace(regexp_replace(partition_by, '[()]', '', 'g'), '[ -]', '_', 'g')) AS partition_name
    FROM source_registry
    JOIN landed_files ON starts_with(file_path, replace(path_template, '{{ ds }}', drop_date::VARCHAR))
), items AS (
    SELECT owned.*, unnest(if(source_format = 'json', studies, entries)) AS item
    FROM owned JOIN files_as_json USING (table_name, file_id)
    WHERE source_format IN ('json', 'fhir_json')
), records AS (
    SELECT source_name, cells[list_position(names, partition_name)] AS value
    FROM owned JOIN csv_records USING (table_name, file_id)
    WHERE source_format = 'csv'
    UNION ALL
    SELECT source_name, CASE source_format || ' ' || partition_by
        WHEN 'json status' THEN item ->> '$.protocolSection.statusModule.overallStatus'
        WHEN 'fhir_json resourceType' THEN item ->> '$.resource.resourceType' END
    FROM items
)
SELECT source_name, nullif(value, '') AS partition_value, count(*) AS record_count FROM records GROUP BY ALL

-- The finding for each claims file and expected column.
WITH expected AS (
    SELECT file_id, names, unnest(['facility_id', 'facility_name', 'period', 'avg_spending_hospital',
                                   'avg_spending_state', 'avg_spending_national']) AS column_name
    FROM files_as_csv
    WHERE table_name = 'claim_files'
), looked_up AS (
    SELECT *, replace(column_name, 'avg_spending', 'avg_spndg_per_ep') AS name,
           if(column_name LIKE 'avg%', 'double', 'string') AS expected_type
    FROM expected
), non_numbers AS (
    SELECT file_id, name, count(*) AS cells
    FROM csv_cells
    WHERE table_name = 'claim_files' AND name LIKE 'avg%' AND NOT is_missing AND NOT is_number
    GROUP BY ALL
), counted AS (
    SELECT *, len(list_filter(names, lambda other: other = name)) AS uses FROM looked_up
)
SELECT file_id, column_name, expected_type,
       CASE WHEN uses = 0 THEN 'missing_column' WHEN uses > 1 THEN 'ambiguous'
            WHEN cells > 0 THEN 'type_mismatch' ELSE 'ok' END AS finding,
       CASE WHEN uses = 1 THEN coalesce(cells, 0) END AS bad_cells
FROM counted LEFT JOIN non_numbers USING (file_id, name)

-- Nulls, type and distinct values of each column of each claims file.
WITH headers AS (
    SELECT file_id, generate_subscripts(header, 1)::INTEGER AS column_no, unnest(header) AS header,
           len(records) AS row_count
    FROM files_as_csv
    WHERE table_name = 'claim_files'
), contents AS (
    SELECT file_id, column_no, count(*) FILTER (is_missing) AS null_cells,
           bool_and(regexp_full_match(cell, ' *[+-]?\d+ *') AND try_cast(cell AS BIGINT) IS NOT NULL) AS all_integers,
           bool_and(is_missing OR is_number) AS all_numbers, count(DISTINCT cell) FILTER (NOT is_missing) AS variety
    FROM csv_cells
    WHERE table_name = 'claim_files'
    GROUP BY ALL
)
SELECT headers.*, 100 * null_cells / row_count AS null_pct,
       (row_number() OVER (PARTITION BY file_id ORDER BY null_cells DESC, column_no))::INTEGER AS null_rank,
       CASE WHEN all_integers THEN 'int64' WHEN all_numbers THEN 'float64' ELSE 'object' END AS inferred_type,
       coalesce(variety, 0) AS distinct_count
FROM headers LEFT JOIN contents USING (file_id, column_no)

-- One row per record and header cell of every landed file read as CSV.
WITH records AS (
    SELECT table_name, file_id, names, unnest(records) AS cells FROM files_as_csv
), placed AS (
    SELECT table_name, file_id, generate_subscripts(names, 1) AS column_no, unnest(names) AS name,
           unnest(cells[:len(names)]) AS cell
    FROM records
)
SELECT *, cell IS NULL OR cell IN (FROM missing_markers) AS is_missing,
       regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
           AND coalesce(isfinite(try_cast(cell AS DOUBLE)), false) AS is_number
FROM placed

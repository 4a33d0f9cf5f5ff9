-- Each header spelling with its sanitized name, its use and its collisions.
WITH cells AS (
    SELECT file_id, drop_date, unnest(header) AS raw_name, unnest(names) AS clean_name
    FROM files_as_csv
    WHERE table_name = 'claim_files'
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY file_id, clean_name) AS uses FROM cells
)
SELECT raw_name, clean_name, count(DISTINCT file_id) AS file_count,
       count(DISTINCT file_id) FILTER (uses > 1) AS collision_files,
       min(drop_date) AS first_drop, max(drop_date) AS last_drop
FROM counted
GROUP BY ALL

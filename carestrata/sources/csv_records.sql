-- One row per record of each file whose names don't collide.
SELECT * EXCLUDE (body, records), generate_subscripts(records, 1) AS record_no, unnest(records) AS cells
FROM files_as_csv
WHERE NOT header_collision

-- One row per entry of the readable bundles. "recency" is 1 for the latest version of a type and id.
WITH entries AS (
    SELECT file_id, drop_date, received_at, generate_subscripts(entries, 1) AS position,
           json_extract(unnest(entries), '$.resource') AS resource
    FROM files_as_json
    WHERE table_name = 'patient_bundles'
), typed AS (
    SELECT *, resource ->> '$.resourceType' AS resource_type, resource ->> '$.id' AS id,
           regexp_extract(resource ->> '$.subject.reference', '[^/:]*$') AS subject_id
    FROM entries
)
SELECT *, row_number() OVER (
    PARTITION BY resource_type, id ORDER BY received_at DESC, file_id DESC, position DESC) AS recency
FROM typed

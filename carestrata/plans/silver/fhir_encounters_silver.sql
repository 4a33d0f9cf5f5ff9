-- The latest version of each Encounter, flat.
SELECT id AS encounter_id, subject_id AS patient_id,
       regexp_extract(resource ->> '$.serviceProvider.reference', '[^/:]*$') AS facility_id,
       resource ->> '$.status' AS status, resource ->> '$.class.code' AS class_code, started_at, ended_at,
       received_at AS ingestion_timestamp,
       year(started_at AT TIME ZONE 'UTC')::INTEGER AS year, month(started_at AT TIME ZONE 'UTC')::INTEGER AS month
FROM resource_instants
WHERE resource_type = 'Encounter'

-- Each patient id with the smallest id that it can reach over links.
WITH RECURSIVE patients AS (
    SELECT id, resource FROM bundle_resources WHERE resource_type = 'Patient' AND id IS NOT NULL
), declared AS (
    SELECT id, regexp_extract(unnest(resource ->> '$.link[*].other.reference'), '[^/:]*$') AS other FROM patients
), links AS (
    SELECT unnest([id, other]) AS here, unnest([other, id]) AS there
    FROM declared
    WHERE other IN (SELECT id FROM patients)
), reach AS (
    SELECT id AS patient_id, id AS reached FROM patients
    UNION
    SELECT patient_id, there FROM reach JOIN links ON here = reached
)
SELECT patient_id, min(reached) AS master_id, count(*) AS cluster_size FROM reach GROUP BY ALL

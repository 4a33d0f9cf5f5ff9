-- The references whose target no bundle delivered.
WITH checked AS (
    SELECT resource_type, id AS resource_id, resource,
           unnest(['subject', 'encounter', 'serviceProvider', 'partOf']) AS field_name,
           unnest(['Patient', 'Encounter', 'Organization', 'Organization']) AS target_type
    FROM bundle_resources
    WHERE recency = 1 AND resource_type IS NOT NULL AND id IS NOT NULL
), pointers AS (
    SELECT *, regexp_extract(resource ->> ('$.' || field_name || '.reference'), '[^/:]*$') AS target_id FROM checked
)
SELECT resource_type, resource_id, field_name, target_id
FROM pointers ANTI JOIN bundle_resources targets ON targets.resource_type = target_type AND targets.id = target_id
WHERE target_id IS NOT NULL

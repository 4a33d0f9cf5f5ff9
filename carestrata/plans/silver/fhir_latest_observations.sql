-- Each patient's most recent numeric result per code.
WITH results AS (
    SELECT subject_id AS patient_id, resource ->> '$.code.text' AS code, id AS observation_id, observed_at,
           try_cast(resource ->> '$.valueQuantity.value' AS DOUBLE) AS value,
           resource ->> '$.valueQuantity.unit' AS unit
    FROM resource_instants
    WHERE resource_type = 'Observation'
)
SELECT *, count(*) OVER (PARTITION BY patient_id, code) AS observation_count
FROM results
WHERE patient_id IS NOT NULL AND code IS NOT NULL AND observed_at IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_id, code ORDER BY observed_at DESC, observation_id DESC) = 1

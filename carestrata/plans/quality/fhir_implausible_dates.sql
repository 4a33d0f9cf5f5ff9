-- Current patients and encounters whose dates can't be true.
WITH patients AS (
    SELECT *, timezone('UTC', ingestion_timestamp)::DATE AS delivered
    FROM patients_bronze_to_silver
    WHERE patient_id IS NOT NULL
)
SELECT 'Patient' AS resource_type, patient_id AS resource_id, 'born_after_delivery' AS finding
FROM patients WHERE birth_date > delivered
UNION ALL
SELECT 'Patient', patient_id, 'impossibly_old' FROM patients WHERE year(delivered) - year(birth_date) > 120
UNION ALL
SELECT 'Encounter', encounter_id, 'ends_before_start' FROM fhir_encounters_silver WHERE ended_at < started_at
UNION ALL
SELECT 'Encounter', encounter_id, 'starts_before_birth'
FROM fhir_encounters_silver JOIN patients USING (patient_id)
WHERE timezone('UTC', started_at)::DATE < birth_date

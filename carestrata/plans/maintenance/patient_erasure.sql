-- Each table's rows by month, with and without the patients of the last load and the ids linked to them.
WITH requested AS (
    SELECT patient_id FROM stored_patients
    QUALIFY rank() OVER (ORDER BY (ingestion_timestamp AT TIME ZONE 'UTC')::DATE DESC) = 1
), erased AS (
    SELECT patient_id FROM requested
    UNION
    SELECT patient_id FROM patient_link_clusters
    WHERE master_id IN (SELECT master_id FROM patient_link_clusters JOIN requested USING (patient_id))
), held AS (
    SELECT 'patients' AS table_name, year, month, patient_id FROM patients_bronze_to_silver
    UNION ALL SELECT 'encounters', year, month, patient_id FROM fhir_encounters_silver
    UNION ALL SELECT 'claims', year, month, patient_id FROM claims_standardize
    UNION ALL SELECT 'patient_claims', NULL, NULL, patient_id FROM patient_claims_detail
)
SELECT table_name, year, month, count(*) AS rows_before, count(erased.patient_id) AS rows_erased,
       rows_before - rows_erased AS rows_after
FROM held LEFT JOIN erased ON held.patient_id = erased.patient_id
GROUP BY table_name, year, month

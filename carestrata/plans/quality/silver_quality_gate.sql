-- Rows and null keys of each silver table.
SELECT *, row_count > 0 AND null_keys = 0 AS passed FROM (
    SELECT 'hospital_claims' AS table_name, 'facility_id' AS key_column, count(*) AS row_count,
           count(*) - count(facility_id) AS null_keys
    FROM claims_bronze_to_silver
    UNION ALL SELECT 'patients', 'patient_id', count(*), count(*) - count(patient_id) FROM patients_bronze_to_silver
    UNION ALL SELECT 'clinical_trials', 'nct_id', count(*), count(*) - count(nct_id) FROM trials_bronze_to_silver
)

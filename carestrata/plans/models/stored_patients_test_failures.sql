-- The values in all stored loads that fail the patient tests.
SELECT if(patient_id IS NULL, 'not_null', 'unique') AS test_name, 'patient_id' AS column_name,
       patient_id AS failing_value, count(*) AS n_records
FROM stored_patients
GROUP BY patient_id
HAVING patient_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'accepted_values', 'gender', gender, count(*)
FROM stored_patients
WHERE gender NOT IN ('male', 'female', 'other', 'unknown')
GROUP BY gender

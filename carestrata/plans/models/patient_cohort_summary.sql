-- Patients by age group and gender.
SELECT age_group, gender, count(patient_id) AS patient_count FROM aged_patients GROUP BY ALL

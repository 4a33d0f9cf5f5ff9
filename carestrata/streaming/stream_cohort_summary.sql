-- Patients that have an id, by age group and gender.
SELECT * FROM patient_cohort_summary WHERE patient_count > 0

-- The share of each cohort that has each condition.
WITH cohorts AS (
    SELECT age_group, gender, count(patient_id) AS cohort_patients FROM aged_patients GROUP BY ALL
)
SELECT cohorts.age_group, cohorts.gender, condition_name, count(*) AS affected_patients, cohort_patients,
       count(*) / cohort_patients AS prevalence
FROM patient_conditions cases
JOIN cohorts ON cases.age_group = cohorts.age_group AND cases.gender IS NOT DISTINCT FROM cohorts.gender
GROUP BY cohorts.age_group, cohorts.gender, condition_name, cohort_patients

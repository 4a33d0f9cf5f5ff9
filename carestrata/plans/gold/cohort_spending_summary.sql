-- Patients, claims and spending by age group and gender.
SELECT age_group, gender, count(DISTINCT patients.patient_id) AS patient_count,
       count(DISTINCT claims.patient_id) AS patients_with_claims, count(claim_id) AS claim_count,
       coalesce(sum(avg_spending_hospital), 0) AS total_spending, total_spending / patient_count AS spending_per_patient
FROM aged_patients patients LEFT JOIN claims_current claims ON claims.patient_id = patients.patient_id
WHERE patients.patient_id IS NOT NULL
GROUP BY age_group, gender

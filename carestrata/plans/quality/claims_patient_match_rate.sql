-- Per facility, the current claims that do and don't find their patient.
SELECT facility_id, count(*) AS claim_count, count(*) - count(claims.patient_id) AS no_patient_id,
       count(claims.patient_id) - count(patients.patient_id) AS unmatched, count(patients.patient_id) AS "matched",
       count(patients.patient_id) / count(*) AS match_rate,
       sum(if(patients.patient_id IS NULL, avg_spending_hospital, 0)) AS lost_spending
FROM claims_current claims LEFT JOIN patients_bronze_to_silver patients ON patients.patient_id = claims.patient_id
GROUP BY ALL

-- One wide row per patient, without nulls.
SELECT patient_id, coalesce(gender, 'Unknown') AS gender, coalesce(age, -1)::DOUBLE AS age,
       coalesce(claim_count, 0) AS claim_count, coalesce(facility_count, 0) AS facility_count,
       coalesce(mean_spending, -1) AS mean_spending, coalesce(encounter_count, 0) AS encounter_count,
       coalesce(inpatient_count, 0) AS inpatient_count, coalesce(hba1c, -1) AS latest_hba1c,
       coalesce(bmi, -1) AS latest_bmi
FROM aged_patients
LEFT JOIN (SELECT patient_id, count(*) AS claim_count, count(DISTINCT facility_id) AS facility_count,
                  avg(avg_spending_hospital) AS mean_spending
           FROM claims_current GROUP BY ALL) USING (patient_id)
LEFT JOIN (SELECT patient_id, count(*) AS encounter_count, count(*) FILTER (class_code = 'IMP') AS inpatient_count
           FROM fhir_encounters_silver GROUP BY ALL) USING (patient_id)
LEFT JOIN (SELECT patient_id, value AS hba1c FROM fhir_latest_observations WHERE code = 'hba1c') USING (patient_id)
LEFT JOIN (SELECT patient_id, value AS bmi FROM fhir_latest_observations WHERE code = 'bmi') USING (patient_id)
WHERE patient_id IS NOT NULL

-- Every current claim with its patient.
SELECT claim_id, patient_id, first_name, last_name, gender, birth_date, facility_id, claim_type, service_date,
       avg_spending_hospital, avg_spending_state, avg_spending_national, claims.year - patients.year AS age_at_service
FROM claims_current claims JOIN patients_bronze_to_silver patients USING (patient_id)

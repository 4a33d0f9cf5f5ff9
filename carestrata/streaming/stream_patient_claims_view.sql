-- Every current claim with its patient.
SELECT claim_id, record_id, patient_id, last_name, gender, birth_date, facility_id, service_date, avg_spending_hospital
FROM claims_current JOIN patients_bronze_to_silver USING (patient_id)

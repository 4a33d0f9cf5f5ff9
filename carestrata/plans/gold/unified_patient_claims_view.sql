-- Each facility's latest feed row beside its patient.
SELECT patients.*, record_id, claim_id, facility_id, facility_name, period, standardized_date,
       avg_spending_hospital, avg_spending_state, avg_spending_national
FROM patients_bronze_to_silver patients JOIN claims_latest_per_facility USING (patient_id)

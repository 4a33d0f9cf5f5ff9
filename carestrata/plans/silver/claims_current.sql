-- The latest statement of each claim, if it has a facility and positive spending.
SELECT record_id, claim_id, patient_id, facility_id, facility_name, state, claim_type, period,
       standardized_date AS service_date, avg_spending_hospital, avg_spending_state, avg_spending_national,
       year, month, ingestion_timestamp AS processed_at
FROM latest_statements
WHERE facility_id IS NOT NULL AND avg_spending_hospital > 0

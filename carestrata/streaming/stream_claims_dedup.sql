-- The distinct records of the feed, typed.
SELECT DISTINCT record_id, claim_id, facility_id, patient_id, standardized_date,
       avg_spending_hospital, avg_spending_state, avg_spending_national, ingestion_timestamp
FROM claims_standardize

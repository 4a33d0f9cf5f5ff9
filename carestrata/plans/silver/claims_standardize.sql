-- Every feed row with typed dates and amounts.
SELECT record_id, claim_id, patient_id, facility_id, facility_name, state, claim_type, period, end_date_raw,
       standardized_date, avg_spending_hospital, avg_spending_state, avg_spending_national, ingestion_timestamp,
       year, month
FROM typed_claims
WHERE origin = 'feed'

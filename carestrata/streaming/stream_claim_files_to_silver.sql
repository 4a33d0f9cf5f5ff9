-- Every record of the claims files, typed.
SELECT file_id, record_no, facility_id, facility_name, claim_type, period, standardized_date,
       avg_spending_hospital, avg_spending_state, avg_spending_national, ingestion_timestamp, year, month
FROM typed_claims
WHERE origin = 'file'

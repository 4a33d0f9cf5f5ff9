-- The latest CSV record of each facility, typed.
SELECT facility_id, facility_name, state, claim_type, period, end_date_raw, standardized_date,
       avg_spending_hospital, avg_spending_state, avg_spending_national, ingestion_timestamp, year, month
FROM typed_claims
WHERE origin = 'file'
QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY received_at DESC, file_id DESC, record_no DESC) = 1

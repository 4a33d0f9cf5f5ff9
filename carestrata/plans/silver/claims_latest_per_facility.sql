-- The latest feed row of each facility, typed.
SELECT * EXCLUDE (end_date_raw)
FROM claims_standardize
QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY ingestion_timestamp DESC, record_id DESC) = 1

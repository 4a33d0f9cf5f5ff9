-- The latest feed row of each claim, typed.
SELECT *
FROM claims_standardize
WHERE claim_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ingestion_timestamp DESC, record_id DESC) = 1

-- The latest statement of each claim, and how many it has had.
SELECT claim_id, record_id, facility_id, patient_id, standardized_date, avg_spending_hospital, ingestion_timestamp,
       year, month, version_count
FROM latest_statements
JOIN (SELECT claim_id, count(DISTINCT record_id) AS version_count FROM claim_feed GROUP BY ALL) USING (claim_id)

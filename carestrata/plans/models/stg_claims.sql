-- The silver claims that have a facility and positive spending.
SELECT facility_id, facility_name, period, standardized_date AS service_date, avg_spending_hospital,
       avg_spending_state, avg_spending_national, year, month, ingestion_timestamp AS processed_at
FROM claims_bronze_to_silver
WHERE facility_id IS NOT NULL AND avg_spending_hospital > 0

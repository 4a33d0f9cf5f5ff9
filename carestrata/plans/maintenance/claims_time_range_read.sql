-- The distinct records whose period ends within the requested dates.
SELECT DISTINCT record_id, claim_id, facility_id, patient_id, standardized_date, avg_spending_hospital, year, month
FROM claims_standardize
WHERE standardized_date BETWEEN '2024-11-15' AND '2025-02-14'

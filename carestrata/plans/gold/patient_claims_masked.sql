-- Patient claims with a token for the patient and years for dates.
SELECT claim_id, sha256('example-salt:' || patient_id) AS patient_token, gender,
       year(birth_date)::INTEGER AS birth_year, facility_id, claim_type, year(service_date)::INTEGER AS service_year,
       avg_spending_hospital
FROM patient_claims_detail

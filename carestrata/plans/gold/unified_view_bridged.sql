-- Silver claims and patients joined on a made-up number.
WITH numbered AS (
    SELECT * REPLACE ((row_number() OVER (ORDER BY patient_id NULLS FIRST))::VARCHAR AS patient_id)
    FROM patients_bronze_to_silver
)
SELECT numbered.*, facility_id, facility_name, period, standardized_date,
       avg_spending_hospital, avg_spending_state, avg_spending_national
FROM numbered JOIN claims_bronze_to_silver ON patient_id = (('0x' || md5(facility_id)[:8])::BIGINT % 10)::VARCHAR

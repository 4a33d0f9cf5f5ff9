-- Silver patients under the names that the gold models use.
SELECT patient_id, first_name, last_name, gender, birth_date, year AS birth_year, month AS birth_month,
       ingestion_timestamp AS processed_at
FROM patients_bronze_to_silver

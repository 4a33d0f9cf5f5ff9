-- The latest Patient of each id.
SELECT patient_id, birth_date, gender, last_name, first_name, ingestion_timestamp FROM patients_bronze_to_silver

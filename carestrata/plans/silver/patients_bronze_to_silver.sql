-- The latest Patient of each id.
SELECT patient_id, birth_date_raw, gender, last_name, first_name, birth_date, received_at AS ingestion_timestamp,
       year(birth_date)::INTEGER AS year, month(birth_date)::INTEGER AS month
FROM patient_versions
WHERE recency = 1

-- Stored and delivered patients merged, the newer row of each id winning.
WITH stored AS (
    SELECT *, false AS is_incoming
    FROM stored_patients
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY ingestion_timestamp DESC) = 1
), both_sides AS (
    SELECT * FROM stored UNION ALL BY NAME SELECT *, true AS is_incoming FROM patients_bronze_to_silver
)
SELECT patient_id, birth_date, gender, last_name, first_name, ingestion_timestamp,
       CASE WHEN count(*) OVER (PARTITION BY patient_id) = 1 THEN if(is_incoming, 'inserted', 'untouched')
            ELSE if(is_incoming, 'updated', 'stale') END AS action
FROM both_sides
WHERE patient_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY ingestion_timestamp DESC, is_incoming DESC) = 1

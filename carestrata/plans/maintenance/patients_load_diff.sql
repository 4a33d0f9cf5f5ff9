-- The differences between each load of the patients table and the load before it.
WITH numbered AS (
    SELECT *, (ingestion_timestamp AT TIME ZONE 'UTC')::DATE AS load_date,
           dense_rank() OVER (ORDER BY load_date) AS load_no
    FROM stored_patients
), content AS (
    SELECT load_no, patient_id, struct_pack(birth_date, gender, last_name, first_name) AS fields
    FROM numbered
    WHERE patient_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY load_no, patient_id ORDER BY ingestion_timestamp DESC) = 1
), compared AS (
    SELECT load_no, patient_id, content.fields AS now, earlier.fields AS formerly
    FROM content FULL JOIN (SELECT * REPLACE (load_no + 1 AS load_no) FROM content) earlier USING (load_no, patient_id)
)
SELECT load_date, patient_id,
       CASE WHEN formerly IS NULL THEN 'inserted' WHEN now IS NULL THEN 'deleted' ELSE 'updated' END AS change,
       unnest(coalesce(now, formerly))
FROM compared JOIN (SELECT DISTINCT load_no, load_date FROM numbered) USING (load_no)
WHERE now IS DISTINCT FROM formerly

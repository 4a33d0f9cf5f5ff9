-- Every version of each patient with the interval in which it was valid.
WITH arrivals AS (
    SELECT patient_id, received_at, struct_pack(birth_date, gender, last_name, first_name) AS fields
    FROM patient_versions
    WHERE patient_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id, received_at ORDER BY file_id DESC, position DESC) = 1
), starts AS (
    SELECT * FROM arrivals
    QUALIFY fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY patient_id ORDER BY received_at)
)
SELECT patient_id, (row_number() OVER timeline)::INTEGER AS version_no, fields.*, received_at AS valid_from,
       lead(received_at) OVER timeline AS valid_to
FROM starts
WINDOW timeline AS (PARTITION BY patient_id ORDER BY received_at)

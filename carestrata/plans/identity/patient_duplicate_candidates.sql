-- Patients born on the same day with nearly the same name. DuckDB's edit distance counts bytes, so the
-- characters of each pair are first mapped to single-byte ones.
WITH people AS (
    SELECT patient_id, birth_date, lower(trim(first_name, ' ') || ' ' || trim(last_name, ' ')) AS name
    FROM patients_bronze_to_silver
    WHERE trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> ''
), pairs AS (
    SELECT a.patient_id AS patient_id_a, b.patient_id AS patient_id_b, a.birth_date, a.name AS name_a, b.name AS name_b,
           array_to_string(list_distinct(regexp_extract_all(a.name || b.name, '(?s).')), '') AS letters,
           (SELECT string_agg(chr(code::INTEGER), '') FROM range(1, 128) AS codes (code)) AS bytes
    FROM people a JOIN people b ON a.birth_date = b.birth_date AND a.patient_id < b.patient_id
)
SELECT patient_id_a, patient_id_b, birth_date,
       levenshtein(translate(name_a, letters, bytes), translate(name_b, letters, bytes))::INTEGER AS name_distance
FROM pairs
WHERE name_distance <= 2

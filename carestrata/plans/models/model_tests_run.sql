-- The failures of each declared test.
SELECT *, failures = 0 AS passed FROM (VALUES
    ('stg_patients', 'patient_id', 'not_null', (SELECT count(*) FROM stg_patients WHERE patient_id IS NULL)),
    ('stg_patients', 'patient_id', 'unique',
        (SELECT count(patient_id) FROM (SELECT patient_id FROM stg_patients GROUP BY ALL HAVING count(*) > 1))),
    ('stg_patients', 'gender', 'accepted_values',
        (SELECT count(DISTINCT gender) FROM stg_patients WHERE gender NOT IN ('male', 'female', 'other', 'unknown'))),
    ('stg_claims', 'facility_id', 'not_null', (SELECT count(*) FROM stg_claims WHERE facility_id IS NULL)),
    ('starter_first', 'id', 'not_null', 1),
    ('starter_first', 'id', 'unique', 0),
    ('starter_second', 'id', 'not_null', 0),
    ('starter_second', 'id', 'unique', 0)
) AS tests (model_name, column_name, test_name, failures)

-- Each patient once for every distinct condition.
SELECT DISTINCT patient_id, gender, age, age_group, lower(trim(resource ->> '$.code.text', ' ')) AS condition_name
FROM bundle_resources JOIN aged_patients ON patient_id = subject_id
WHERE resource_type = 'Condition' AND id IS NOT NULL AND recency = 1 AND condition_name IS NOT NULL

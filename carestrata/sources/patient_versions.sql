-- Every delivered Patient, flat.
SELECT id AS patient_id, resource ->> '$.birthDate' AS birth_date_raw, resource ->> '$.gender' AS gender,
       resource ->> '$.name[0].family' AS last_name,
       CASE WHEN json_type(resource, '$.name[0].given') = 'ARRAY'
            THEN coalesce(list_aggregate(resource ->> '$.name[0].given[*]', 'string_agg', ' '), '') END AS first_name,
       CASE WHEN regexp_full_match(birth_date_raw, ' *\d{4}-\d\d?-\d\d? *')
            THEN try_strptime(trim(birth_date_raw), '%Y-%m-%d')::DATE END AS birth_date,
       drop_date, received_at, file_id, position, recency
FROM bundle_resources
WHERE resource_type = 'Patient'

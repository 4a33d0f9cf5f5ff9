-- Groups of masked claims that agree in ever more columns, and how many hold under five patients.
WITH labelled AS (
    SELECT patient_token,
           unnest(['gender', 'gender,birth_year', 'gender,birth_year,facility_id',
                   'gender,birth_year,facility_id,service_year']) AS known_columns,
           unnest([json_array(gender), json_array(gender, birth_year), json_array(gender, birth_year, facility_id),
                   json_array(gender, birth_year, facility_id, service_year)]) AS known_values
    FROM patient_claims_masked
), grouped AS (
    SELECT known_columns, count(DISTINCT patient_token) AS patients, count(*) AS claims
    FROM labelled
    GROUP BY known_columns, known_values
)
SELECT known_columns, count(*) AS group_count, count(*) FILTER (patients < 5) AS small_groups,
       min(patients) AS fewest_patients, sum(if(patients < 5, claims, 0))::BIGINT AS exposed_claims,
       exposed_claims / sum(claims) AS exposed_share
FROM grouped
GROUP BY known_columns

-- Each recruiting trial's sites with the facility that bills under that name, found by trying all of its patients.
WITH recruiting AS (
    SELECT nct_id, protocol ->> '$.eligibilityModule.sex' AS sex,
           list_transform(protocol ->> ['$.eligibilityModule.minimumAge', '$.eligibilityModule.maximumAge'],
               lambda stated: try_cast(regexp_extract(stated, '^(\d+) (Years?|Months?)$', 1) AS DOUBLE)
                              / if(stated LIKE '%Month%', 12, 1)) AS limits,
           list_transform(protocol ->> '$.conditionsModule.conditions[*]', lambda c: lower(trim(c, ' '))) AS conditions,
           unnest(json_extract(protocol, '$.contactsLocationsModule.locations[*]')) AS location
    FROM study_versions
    WHERE recency = 1 AND nct_id IS NOT NULL AND status = 'RECRUITING'
), sites AS (
    SELECT *, lower(trim(location ->> '$.facility', ' ')) AS site_name, location ->> '$.state' AS state FROM recruiting
), billers AS (
    SELECT lower(trim(facility_name, ' ')) AS site_name, state, facility_id, count(*) AS claims
    FROM claims_current
    GROUP BY ALL
), resolved AS (
    SELECT site_name, state, count(*) AS candidates, first(facility_id ORDER BY claims DESC, facility_id) AS facility_id
    FROM billers
    GROUP BY site_name, state
), served AS (
    SELECT DISTINCT facility_id, patient_id FROM claims_current JOIN aged_patients USING (patient_id)
)
SELECT nct_id, site_name, state, facility_id, coalesce(candidates, 0) AS candidate_count,
       count(DISTINCT patient_id) AS site_patients,
       count(DISTINCT patient_id) FILTER (
           list_contains(conditions, condition_name)
           AND CASE sex WHEN 'MALE' THEN gender = 'male' WHEN 'FEMALE' THEN gender = 'female' ELSE true END
           AND (limits[1] IS NULL OR age >= limits[1]) AND (limits[2] IS NULL OR age <= limits[2])) AS eligible_patients
FROM sites LEFT JOIN resolved USING (site_name, state) LEFT JOIN served USING (facility_id)
LEFT JOIN patient_conditions USING (patient_id)
WHERE site_name IS NOT NULL AND state IS NOT NULL
GROUP BY ALL

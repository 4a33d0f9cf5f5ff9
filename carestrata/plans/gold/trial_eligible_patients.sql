-- The patients who fit each recruiting trial and condition, found by trying each of them.
WITH openings AS (
    SELECT nct_id, protocol ->> '$.eligibilityModule.sex' AS sex,
           list_transform(protocol ->> ['$.eligibilityModule.minimumAge', '$.eligibilityModule.maximumAge'],
               lambda stated: try_cast(regexp_extract(stated, '^(\d+) (Years?|Months?)$', 1) AS DOUBLE)
                              / if(stated LIKE '%Month%', 12, 1)) AS limits,
           lower(trim(unnest(protocol ->> '$.conditionsModule.conditions[*]'), ' ')) AS condition_name
    FROM study_versions
    WHERE recency = 1 AND nct_id IS NOT NULL AND status = 'RECRUITING'
)
SELECT nct_id, condition_name, count(DISTINCT patient_id) FILTER (
           CASE sex WHEN 'MALE' THEN gender = 'male' WHEN 'FEMALE' THEN gender = 'female' ELSE true END
           AND (limits[1] IS NULL OR age >= limits[1]) AND (limits[2] IS NULL OR age <= limits[2])) AS eligible_patients
FROM openings LEFT JOIN patient_conditions USING (condition_name)
WHERE condition_name IS NOT NULL
GROUP BY ALL

-- The layouts of all delivered date texts, with how many values of each can't be read.
WITH instants AS (
    SELECT resource_type || '.' || path AS field, resource ->> ('$.' || path) AS cell
    FROM bundle_resources
    JOIN (VALUES ('Encounter', 'period.start'), ('Encounter', 'period.end'), ('Observation', 'effectiveDateTime'),
                 ('Condition', 'onsetDateTime')) AS timed(resource_type, path) USING (resource_type)
), readings AS (
    SELECT 'claim.period' AS field, period AS cell, standardized_date IS NOT NULL AS readable FROM claims_standardize
    UNION ALL
    SELECT 'Patient.birthDate', birth_date_raw, birth_date IS NOT NULL FROM patient_versions
    UNION ALL
    SELECT 'trial.start_date', start_date,
           regexp_full_match(start_date, ' *(\d{4}-\d\d?(-\d\d?)?|[A-Za-z]+ \d{4}) *')
           AND try_strptime(trim(start_date), ['%Y-%m-%d', '%Y-%m', '%B %Y']) IS NOT NULL
    FROM study_versions
    UNION ALL
    SELECT field, cell, regexp_full_match(cell, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)')
                        AND try_cast(cell AS TIMESTAMPTZ) IS NOT NULL
    FROM instants
)
SELECT field, regexp_replace(regexp_replace(cell, '[0-9]', '9', 'g'), '\p{L}{2,}', 'word', 'g') AS layout,
       count(*) AS value_count, count(*) FILTER (NOT readable) AS unreadable_count
FROM readings
WHERE cell IS NOT NULL
GROUP BY ALL

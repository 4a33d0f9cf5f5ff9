-- The latest version of each resource that has an id, with its times where they are full instants.
WITH timed AS (
    SELECT *, list_transform(
        resource ->> ['$.period.start', '$.period.end', '$.effectiveDateTime'],
        lambda cell: CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)')
                          THEN try_cast(cell AS TIMESTAMPTZ) END) AS instants
    FROM bundle_resources
    WHERE recency = 1 AND id IS NOT NULL
)
SELECT *, instants[1] AS started_at, instants[2] AS ended_at, instants[3] AS observed_at FROM timed

-- Each billing facility with its top owner, found by walking down from the ids that have no owner.
WITH RECURSIVE owners AS (
    SELECT id, regexp_extract(resource ->> '$.partOf.reference', '[^/:]*$') AS owner_id
    FROM bundle_resources
    WHERE resource_type = 'Organization' AND id IS NOT NULL AND recency = 1 AND owner_id IS NOT NULL
), facilities AS (
    SELECT facility_id, sum(avg_spending_hospital) AS facility_spending FROM claims_current GROUP BY ALL
), descent AS (
    SELECT facility_id, facility_id AS root_id, 0 AS depth
    FROM (SELECT facility_id FROM facilities UNION SELECT owner_id FROM owners EXCEPT SELECT id FROM owners)
    UNION ALL
    SELECT id, root_id, depth + 1 FROM descent JOIN owners ON owner_id = facility_id
)
SELECT facility_id, facility_spending, root_id, depth,
       CASE WHEN root_id IS NOT NULL THEN count(*) OVER same_root END AS system_facilities,
       CASE WHEN root_id IS NOT NULL THEN sum(facility_spending) OVER same_root END AS system_spending
FROM facilities LEFT JOIN descent USING (facility_id)
WINDOW same_root AS (PARTITION BY root_id)

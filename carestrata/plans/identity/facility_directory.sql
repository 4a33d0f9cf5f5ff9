-- Each facility's most used name and state among its current claims; the first in text order on a tie.
WITH cleared AS (
    SELECT facility_id,
           if(trim(facility_name, ' ') IN (FROM missing_markers), NULL, trim(facility_name, ' ')) AS name,
           if(trim(state, ' ') IN (FROM missing_markers), NULL, trim(state, ' ')) AS state
    FROM claims_current
), counted AS (
    SELECT *, count(name) OVER (PARTITION BY facility_id, name) AS name_uses,
           count(state) OVER (PARTITION BY facility_id, state) AS state_uses
    FROM cleared
)
SELECT facility_id, first(name ORDER BY name_uses DESC, name) AS facility_name,
       count(DISTINCT name) AS facility_name_variants, first(state ORDER BY state_uses DESC, state) AS state,
       count(DISTINCT state) AS state_variants, count(*) AS claim_count
FROM counted
GROUP BY facility_id

-- The feed with missing categories as 'Unknown' and other missing cells as null.
WITH cleared AS (
    SELECT record_id,
           if(facility_id IN (FROM missing_markers), NULL, facility_id) AS facility_id,
           if(patient_id IN (FROM missing_markers), NULL, patient_id) AS patient_id,
           if(facility_name IN (FROM missing_markers), NULL, facility_name) AS facility_name,
           if(state IN (FROM missing_markers), NULL, state) AS state,
           if(claim_type IN (FROM missing_markers), NULL, claim_type) AS claim_type,
           if(footnote IN (FROM missing_markers), NULL, footnote) AS footnote
    FROM claim_feed
)
SELECT * REPLACE (coalesce(facility_name, 'Unknown') AS facility_name, coalesce(state, 'Unknown') AS state,
                  coalesce(claim_type, 'Unknown') AS claim_type),
       (3 - list_count([facility_name, state, claim_type]))::INTEGER AS filled_cells
FROM cleared

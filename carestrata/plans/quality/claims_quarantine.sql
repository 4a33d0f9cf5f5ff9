-- The distinct feed records that have something wrong, with every reason.
SELECT DISTINCT record_id, claim_id, facility_id, period, avg_spndg_per_ep_hospital, received_at,
       concat_ws(',', if(facility_id IS NULL, 'no_facility', NULL), if(standardized_date IS NULL, 'bad_period', NULL),
                 if(amounts[1] IS NULL, 'bad_spending', NULL),
                 if(amounts[1] <= 0, 'nonpositive_spending', NULL)) AS reasons
FROM typed_claims
WHERE origin = 'feed' AND reasons <> ''

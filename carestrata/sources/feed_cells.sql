-- One row per text cell of the claims feed.
SELECT drop_date, received_at, column_name, value, value IS NULL OR value IN (FROM missing_markers) AS is_missing
FROM claim_feed UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    facility_id, facility_name, state, claim_type, period, avg_spndg_per_ep_hospital, avg_spndg_per_ep_state,
    avg_spndg_per_ep_national, episode_count, footnote, patient_id))

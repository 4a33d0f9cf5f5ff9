-- Chains of overlapping windows around stays, joined with every claim that falls in them.
WITH windows AS (
    SELECT *, started_at::DATE AS admitted, ended_at::DATE AS discharged,
           coalesce(admitted - 3 > max(ended_at::DATE + 30) OVER (PARTITION BY patient_id
               ORDER BY started_at, encounter_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM inpatient_readmissions
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY patient_id ORDER BY started_at, encounter_id) AS episode
    FROM windows
), episodes AS (
    SELECT *, admitted - 3 AS episode_start, max(discharged + 30) OVER whole AS episode_end,
           count(*) OVER whole AS stay_count
    FROM numbered
    WINDOW whole AS (PARTITION BY patient_id, episode)
    QUALIFY opens
)
SELECT encounter_id AS episode_id, e.patient_id, e.facility_id, episode_start, episode_end, stay_count,
       count(claim_id) AS claim_count,
       coalesce(sum(avg_spending_hospital) FILTER (service_date < admitted), 0) AS spending_before,
       coalesce(sum(avg_spending_hospital) FILTER (service_date BETWEEN admitted AND discharged), 0) AS spending_during,
       coalesce(sum(avg_spending_hospital) FILTER (service_date > discharged), 0) AS spending_after
FROM episodes e
LEFT JOIN claims_current c ON c.patient_id = e.patient_id AND service_date BETWEEN episode_start AND episode_end
GROUP BY ALL

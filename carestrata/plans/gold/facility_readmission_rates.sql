-- Readmissions per discharging facility, among the stays whose 30 days the deliveries cover.
WITH counted AS (
    SELECT facility_id, count(*) AS stay_count, count(*) FILTER (readmitted) AS readmission_count,
           avg(readmitted::INTEGER) AS readmission_rate
    FROM inpatient_readmissions
    WHERE facility_id IS NOT NULL
      AND ended_at + INTERVAL 720 HOURS <= (SELECT max(received_at) FROM patient_bundles)
    GROUP BY facility_id
)
SELECT *,
       (readmission_count + 2 - 2 * sqrt(readmission_count * (1 - readmission_rate) + 1)) / (stay_count + 4)
           AS lowest_plausible_rate,
       sum(readmission_count) OVER () / sum(stay_count) OVER () AS overall_rate,
       lowest_plausible_rate > overall_rate AS stands_out
FROM counted

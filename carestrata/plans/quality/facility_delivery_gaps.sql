-- Runs of three or more silent days per facility, found by listing every day since its first delivery.
WITH days AS (
    SELECT facility_id,
           unnest(generate_series(min(drop_date), (SELECT max(drop_date) FROM claim_feed), INTERVAL 1 DAY))::DATE
               AS drop_date,
           max(claim_feed.drop_date) AS last_delivery
    FROM claim_feed
    WHERE facility_id IS NOT NULL
    GROUP BY facility_id
), silent AS (
    SELECT *, drop_date - (row_number() OVER (PARTITION BY facility_id ORDER BY drop_date))::INTEGER AS stretch
    FROM days ANTI JOIN claim_feed USING (facility_id, drop_date)
)
SELECT facility_id, min(drop_date) AS gap_start, max(drop_date) AS gap_end, count(*)::INTEGER AS gap_days,
       bool_and(drop_date > last_delivery) AS still_open
FROM silent
GROUP BY facility_id, stretch
HAVING count(*) >= 3

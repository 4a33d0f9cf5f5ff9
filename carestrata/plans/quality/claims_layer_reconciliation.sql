-- The feed's rows per delivery date, each put in the first class that applies to it.
WITH classed AS (
    SELECT drop_date, avg_spending_hospital, CASE
        WHEN row_number() OVER (PARTITION BY record_id) > 1 THEN 'repeated'
        WHEN claim_id IS NULL THEN 'no claim'
        WHEN rank() OVER (PARTITION BY claim_id ORDER BY received_at DESC, record_id DESC) > 1 THEN 'superseded'
        WHEN facility_id IS NULL THEN 'no facility'
        WHEN avg_spending_hospital <= 0 THEN 'no spending'
        ELSE 'staged' END AS fate
    FROM typed_claims
    WHERE origin = 'feed'
)
SELECT drop_date, count(*) AS raw_rows, count(*) FILTER (fate = 'repeated') AS repeated_rows,
       count(*) FILTER (fate = 'no claim') AS no_claim_id, count(*) FILTER (fate = 'superseded') AS superseded,
       count(*) FILTER (fate = 'no facility') AS no_facility, count(*) FILTER (fate = 'no spending') AS no_spending,
       count(*) FILTER (fate = 'staged') AS staged_rows,
       sum(if(fate = 'staged', avg_spending_hospital, 0)) AS staged_spending
FROM classed
GROUP BY ALL

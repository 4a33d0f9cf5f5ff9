-- The claims that are more than ten times above or below the median of their type and year.
SELECT claim_id, facility_id, claim_type, year, avg_spending_hospital, count(*) OVER peers AS peer_count,
       median(avg_spending_hospital) OVER peers AS peer_median, avg_spending_hospital / peer_median AS ratio
FROM claims_current
WINDOW peers AS (PARTITION BY claim_type, year)
QUALIFY ratio > 10 OR ratio < 0.1

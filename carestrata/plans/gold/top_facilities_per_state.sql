-- The five facilities with the highest spending in each state.
WITH totals AS (
    SELECT coalesce(state, 'Unknown') AS state, facility_id, count(*) AS claim_count,
           sum(avg_spending_hospital) AS spending
    FROM claims_current
    GROUP BY ALL
)
SELECT state,
       (row_number() OVER (PARTITION BY state ORDER BY round(spending, 2) DESC, facility_id))::INTEGER AS spending_rank,
       facility_id, claim_count, round(spending, 2) AS total_spending,
       spending / sum(spending) OVER (PARTITION BY state) AS state_share
FROM totals
QUALIFY spending_rank <= 5

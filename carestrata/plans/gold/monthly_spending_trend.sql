-- Spending by claim type and month, with the month before and the last twelve months.
WITH months AS (
    SELECT coalesce(claim_type, 'Unknown') AS claim_type, year, month, year * 12 + month AS month_no,
           count(*) AS claim_count, sum(avg_spending_hospital) AS total_spending
    FROM claims_current
    WHERE service_date IS NOT NULL
    GROUP BY ALL
)
SELECT this.claim_type, this.year, this.month, this.claim_count, this.total_spending,
       sum(past.total_spending) FILTER (past.month_no = this.month_no - 1) AS prior_month_spending,
       sum(past.total_spending) AS trailing_12m_spending
FROM months this
JOIN months past ON past.claim_type = this.claim_type AND this.month_no - past.month_no BETWEEN 0 AND 11
GROUP BY ALL

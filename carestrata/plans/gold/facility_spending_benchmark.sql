-- Each facility's yearly spending against the benchmarks.
SELECT facility_id, year, count(*) AS claim_count, avg(avg_spending_hospital) AS mean_spending,
       sum(avg_spending_hospital) FILTER (avg_spending_state > 0)
           / sum(avg_spending_state) FILTER (avg_spending_state > 0) AS state_ratio,
       sum(avg_spending_hospital) FILTER (avg_spending_national > 0)
           / sum(avg_spending_national) FILTER (avg_spending_national > 0) AS national_ratio
FROM claims_current
GROUP BY ALL

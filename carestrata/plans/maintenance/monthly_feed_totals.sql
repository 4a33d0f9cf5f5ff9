-- Monthly totals of all feed rows, which compaction must leave as they are.
SELECT year, month, count(*) AS row_count, count(DISTINCT record_id) AS record_count,
       sum(greatest(avg_spending_hospital, 0)) AS total_spending
FROM claims_standardize
GROUP BY ALL

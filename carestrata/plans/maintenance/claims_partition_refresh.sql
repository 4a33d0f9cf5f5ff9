-- Monthly totals of the records received early or belonging to a reloaded month.
WITH records AS (
    SELECT DISTINCT *, coalesce(standardized_date BETWEEN '2025-10-01' AND '2026-02-28', false) AS refreshed
    FROM claims_standardize
)
SELECT year, month, count(*) AS row_count, sum(greatest(avg_spending_hospital, 0)) AS total_spending,
       max(ingestion_timestamp) AS last_received, refreshed
FROM records
WHERE refreshed OR ingestion_timestamp < TIMESTAMPTZ '2026-03-23 00:00:00+00'
GROUP BY ALL

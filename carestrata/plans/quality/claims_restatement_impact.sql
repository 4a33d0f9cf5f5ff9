-- Each claim's first statement against its latest, summed by the latest one's facility.
WITH originals AS (
    SELECT * FROM claims_standardize
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ingestion_timestamp, record_id) = 1
), compared AS (
    SELECT latest.facility_id, latest.record_id <> originals.record_id AS restated,
           latest.year * 12 + latest.month IS DISTINCT FROM originals.year * 12 + originals.month AS moved,
           originals.avg_spending_hospital > 0 AND latest.avg_spending_hospital <= 0 AS withdrawn,
           greatest(try_cast(latest.avg_spending_hospital AS DECIMAL(28, 4)), 0)
               - greatest(try_cast(originals.avg_spending_hospital AS DECIMAL(28, 4)), 0) AS change
    FROM latest_statements latest JOIN originals USING (claim_id)
)
SELECT facility_id, count(*) AS claim_count, count(*) FILTER (restated) AS restated_claims,
       count(*) FILTER (moved) AS moved_claims, count(*) FILTER (withdrawn) AS withdrawn_claims,
       sum(change)::DOUBLE AS net_change, sum(abs(change))::DOUBLE AS gross_change
FROM compared
GROUP BY ALL

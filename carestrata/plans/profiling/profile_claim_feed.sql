-- Nulls, missing markers and distinct values of each text column of the feed, even if it has no rows.
SELECT column_name, count(is_missing) AS row_count, row_count - count(value) AS null_count,
       count(*) FILTER (is_missing) AS missing_count, 100 * missing_count / nullif(row_count, 0) AS missing_pct,
       count(DISTINCT value) FILTER (NOT is_missing) AS distinct_count,
       (row_number() OVER (ORDER BY missing_count DESC, column_name))::INTEGER AS missing_rank
FROM unnest(['facility_id', 'facility_name', 'state', 'claim_type', 'period', 'avg_spndg_per_ep_hospital',
             'avg_spndg_per_ep_state', 'avg_spndg_per_ep_national', 'episode_count', 'footnote', 'patient_id'])
     AS text_columns(column_name)
LEFT JOIN feed_cells USING (column_name)
GROUP BY column_name

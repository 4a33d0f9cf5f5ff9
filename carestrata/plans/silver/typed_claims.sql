-- Feed rows and CSV records with typed dates and amounts; "origin" tells them apart.
WITH raw AS (
    SELECT 'feed' AS origin, * FROM claim_feed
    UNION ALL BY NAME
    SELECT 'file' AS origin, records.*, drop_date, received_at
    FROM claim_files_read records JOIN claim_files USING (file_id)
), parsed AS (
    SELECT *, string_split(period, ' - ')[2] AS end_date_raw,
           CASE WHEN regexp_full_match(end_date_raw, ' *(\d\d?/\d\d?/\d{4}|\d{4}-\d\d?-\d\d?) *')
                THEN try_strptime(trim(end_date_raw), ['%m/%d/%Y', '%Y-%m-%d'])::DATE END AS standardized_date,
           list_transform([avg_spndg_per_ep_hospital, avg_spndg_per_ep_state, avg_spndg_per_ep_national],
               lambda cell: CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                                  AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END) AS amounts
    FROM raw
)
SELECT *, coalesce(amounts[1], -1) AS avg_spending_hospital, coalesce(amounts[2], -1) AS avg_spending_state,
       coalesce(amounts[3], -1) AS avg_spending_national, received_at AS ingestion_timestamp,
       year(standardized_date)::INTEGER AS year, month(standardized_date)::INTEGER AS month
FROM parsed

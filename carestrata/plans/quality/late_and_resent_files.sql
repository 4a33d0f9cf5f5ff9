-- Late and repeated files per table and delivery date.
WITH arrivals AS (
    SELECT table_name, drop_date, body, greatest((received_at AT TIME ZONE 'UTC')::DATE - drop_date, 0) AS delay,
           row_number() OVER (PARTITION BY table_name, body ORDER BY received_at, file_id) AS copy_no
    FROM landed_files
)
SELECT table_name, drop_date, count(*) AS file_count, count(*) FILTER (delay > 0) AS late_files,
       max(delay)::INTEGER AS max_delay_days, count(*) FILTER (copy_no > 1 AND body <> '') AS resent_files,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM arrivals
GROUP BY ALL

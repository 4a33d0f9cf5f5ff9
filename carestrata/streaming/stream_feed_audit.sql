-- Rows, missing cells, null facility ids and late rows per UTC hour of arrival.
SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) FILTER (column_name = 'facility_id') AS row_count,
       count(*) FILTER (is_missing) AS null_count,
       count(*) FILTER (column_name = 'facility_id' AND value IS NULL) AS null_keys,
       count(*) FILTER (column_name = 'facility_id' AND (received_at AT TIME ZONE 'UTC')::DATE > drop_date) AS late_rows
FROM feed_cells
GROUP BY ALL

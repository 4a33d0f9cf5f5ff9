-- Per claims file: the ten emptiest columns, the types of the first ten, the distinct values of the first five.
SELECT file_id, column_no, header, row_count, 'null_pct' AS measure, null_pct::DECIMAL(5, 2)::VARCHAR AS value
FROM profile_claim_files WHERE null_rank <= 10
UNION ALL
SELECT file_id, column_no, header, row_count, 'inferred_type', inferred_type
FROM profile_claim_files WHERE column_no <= 10
UNION ALL
SELECT file_id, column_no, header, row_count, 'distinct_count', distinct_count::VARCHAR
FROM profile_claim_files WHERE column_no <= 5

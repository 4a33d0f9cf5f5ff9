-- The landed files that yield no records, and why.
SELECT table_name, file_id, c.file_path,
       CASE WHEN regexp_full_match(coalesce(c.body, ''), '[ \r\n\x{FEFF}]*') THEN 'empty_file'
            WHEN table_name <> 'claim_files' AND document IS NULL THEN 'unreadable'
            WHEN table_name = 'claim_files' AND header_collision THEN 'header_collision'
            WHEN CASE table_name WHEN 'claim_files' THEN len(records) WHEN 'patient_bundles' THEN len(entries)
                                 ELSE len(studies) END = 0 THEN 'no_records' END AS reason
FROM files_as_csv c JOIN files_as_json USING (table_name, file_id)
WHERE reason IS NOT NULL

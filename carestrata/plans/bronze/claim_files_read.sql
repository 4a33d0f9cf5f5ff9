-- The records of all claims files, cells matched by sanitized name.
SELECT file_id, record_no,
       nullif(cells[list_position(names, 'facility_id')], '') AS facility_id,
       nullif(cells[list_position(names, 'facility_name')], '') AS facility_name,
       nullif(cells[list_position(names, 'state')], '') AS state,
       nullif(cells[list_position(names, 'claim_type')], '') AS claim_type,
       nullif(cells[list_position(names, 'period')], '') AS period,
       nullif(cells[list_position(names, 'avg_spndg_per_ep_hospital')], '') AS avg_spndg_per_ep_hospital,
       nullif(cells[list_position(names, 'avg_spndg_per_ep_state')], '') AS avg_spndg_per_ep_state,
       nullif(cells[list_position(names, 'avg_spndg_per_ep_national')], '') AS avg_spndg_per_ep_national,
       nullif(cells[list_position(names, 'episode_count')], '') AS episode_count,
       nullif(cells[list_position(names, 'footnote')], '') AS footnote
FROM csv_records
WHERE table_name = 'claim_files'

-- Every landed file read as JSON: the document if it is readable, and its lists of entries and studies.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS document
    FROM landed_files
)
SELECT *, coalesce(json_extract(document, '$.entry[*]'), []) AS entries,
       coalesce(json_extract(document, '$.studies[*]'), []) AS studies
FROM parsed

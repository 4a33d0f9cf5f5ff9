-- Every field path in the raw JSON with its types, found by descending one level at a time.
WITH RECURSIVE tree AS (
    SELECT table_name, file_id, '$' AS path, document AS node
    FROM files_as_json
    WHERE table_name <> 'claim_files' AND document IS NOT NULL
    UNION ALL
    SELECT table_name, file_id, tree.path || if(json_type(node) = 'ARRAY', '[]', '.' || child.key), child.value
    FROM tree, json_each(node) AS child
    WHERE json_type(node) IN ('ARRAY', 'OBJECT')
), counts AS (
    SELECT table_name, path,
           CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
                WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE coalesce(lower(json_type(node)), 'null') END AS json_type,
           count(*) AS value_count, count(DISTINCT file_id) AS file_count
    FROM tree
    WHERE path <> '$'
    GROUP BY ALL
)
SELECT *, count(*) FILTER (json_type <> 'null') OVER (PARTITION BY table_name, path) > 1 AS mixed FROM counts

-- Every value below the root of the JSON objects in a relation `files`, which the caller defines.
-- json_tree would be shorter, but it keeps a copy of the whole document beside each value.
WITH RECURSIVE walked (file_path, json_path, value) AS (
    SELECT file_path, NULL::TEXT, content::JSON FROM files WHERE try(json_type(content)) = 'OBJECT'
    UNION ALL
    SELECT file_path, if(key IS NULL, json_path || '[]', concat_ws('.', json_path, key)), member
    FROM (
        SELECT file_path, json_path, unnest(json_keys(value)) AS key,
            unnest(json_extract(value, '$.*') || json_extract(value, '$[*]')) AS member
        FROM walked
    )
)
SELECT file_path, json_path,
    CASE
        WHEN json_type(value) = 'VARCHAR' THEN 'string'
        WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(coalesce(json_type(value), 'NULL'))
    END AS json_type
FROM walked
WHERE json_path IS NOT NULL

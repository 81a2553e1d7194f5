WITH documents AS (
    SELECT config_path, CASE WHEN json_valid(body) THEN body END AS doc FROM roster_files
), entries AS (
    SELECT config_path, unnest(doc -> '$.channels[*]') AS entry, generate_subscripts(doc -> '$.channels[*]', 1) AS n
    FROM documents
)
SELECT config_path, n::INT AS entry_no, entry ->> '$.channel_id' AS channel_id,
    coalesce(entry ->> '$.name', 'Unknown') AS name, entry ->> '$.topic' AS topic,
    CASE WHEN (entry ->> '$.channel_id') IS NULL THEN 'missing_channel_id' END AS problem
FROM entries
UNION ALL
SELECT config_path, NULL, NULL, NULL, NULL, 'unreadable' FROM documents
WHERE json_type(doc) IS DISTINCT FROM 'OBJECT' OR json_type(doc, '$.channels') NOT IN ('ARRAY', 'NULL')

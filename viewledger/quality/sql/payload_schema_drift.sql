WITH objects AS (
    SELECT execution_date, raw_payload, count(*) OVER (PARTITION BY execution_date) AS payloads
    FROM raw_videos
    WHERE CASE WHEN json_valid(raw_payload) THEN json_type(raw_payload) = 'OBJECT' END
), members AS (
    SELECT execution_date, payloads, unnest(json_keys(raw_payload)) AS field_name,
        unnest(json_type(raw_payload, '$.*')) AS kind
    FROM objects
), counts AS (
    SELECT execution_date, field_name, payloads, count(*) AS record_count,
        CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type
    FROM members GROUP BY ALL
)
SELECT execution_date, field_name, json_type, record_count, record_count / payloads AS record_share,
    min(execution_date) OVER (PARTITION BY field_name, json_type) AS first_seen_date
FROM counts

SELECT column_name, key_value, count(*) AS occurrences FROM (
    SELECT 'performance_pk' AS column_name, performance_pk AS key_value FROM {fact_projection}
    UNION ALL
    SELECT 'channel_id', channel_id FROM {dim_channels}
)
GROUP BY ALL HAVING count(key_value) > 1

WITH made AS (
    SELECT c.*, r.call_id AS answering_call FROM {numbered_calls} c
    JOIN {answered_requests} r ON r.endpoint = c.endpoint AND r.execution_date = c.execution_date
        AND r.subject = c.subject AND r.page_token IS NOT DISTINCT FROM c.page_token AND c.attempt <= r.attempt
), needed AS (
    SELECT 'playlists' AS endpoint, execution_date, playlist_id, call_id AS answering_call FROM {paged_response_source}
    UNION SELECT 'videos', execution_date, playlist_id, call_id FROM {answered_batches}
), spent AS (
    SELECT execution_date, channel_id, count(*) AS units,
        (epoch_us(max(called_at)) - epoch_us(min(called_at))) // 1000 AS milliseconds
    FROM (
        SELECT execution_date, subject AS channel_id, called_at FROM made WHERE endpoint = 'channels'
        UNION ALL
        SELECT execution_date, channel_id, called_at FROM {uploads_playlist_resolve}
        JOIN needed USING (execution_date, playlist_id) JOIN made USING (endpoint, execution_date, answering_call)
    )
    GROUP BY ALL
), entries AS (
    SELECT *, problem IS NULL AND listed IS TRUE AND spoilt IS NOT TRUE AS passes FROM {entry_outcomes}
    WHERE entry_no IS NOT NULL OR problem IS NOT NULL
)
SELECT config_path, execution_date, entry_no, channel_id, name, runs.status AS run_status,
    if(passes, coalesce(found, 0), NULL) AS video_count, if(passes, coalesce(records, 0), NULL) AS records_fetched,
    if(passes, units, NULL) AS quota_units, if(passes, milliseconds, NULL) AS duration_ms
FROM entries
JOIN {extract_run_summary} runs USING (config_path, execution_date)
LEFT JOIN spent USING (execution_date, channel_id)
LEFT JOIN (SELECT execution_date, playlist_id, count(*) AS found FROM {playlist_items_flatten} GROUP BY ALL)
    USING (execution_date, playlist_id)

WITH titles AS (
    SELECT DISTINCT ON (channel_id) channel_id, channel_title FROM {dim_channels}
    WHERE channel_title IS NOT NULL
    ORDER BY channel_id, last_telemetry_date DESC NULLS LAST, channel_title
)
SELECT fact.*, channel_title FROM {fact_video_join} fact LEFT JOIN titles USING (channel_id)
WHERE fact.channel_id IS NOT NULL AND snapshot_date IS NOT NULL

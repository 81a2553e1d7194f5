SELECT channel_id, channel_title,
    min(published_at) AS first_video_published_at, max(published_at) AS latest_video_published_at,
    count(DISTINCT video_id) AS total_tracked_videos, max(snapshot_date) AS last_telemetry_date
FROM {latest_ingest_dedup}
GROUP BY ALL

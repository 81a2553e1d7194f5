SELECT DISTINCT ON (video_id)
    video_id, channel_id, video_title, published_at, snapshot_date AS metadata_last_updated_date
FROM {latest_ingest_dedup}
ORDER BY video_id, snapshot_date DESC NULLS FIRST

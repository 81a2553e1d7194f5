SELECT 'stg_videos' AS layer, count(*) AS row_count FROM {latest_ingest_dedup}
UNION ALL SELECT 'daily_video_metrics', count(*) FROM {daily_video_metrics}
UNION ALL SELECT 'dim_videos', count(*) FROM {dim_videos}
UNION ALL SELECT 'dim_channels', count(*) FROM {dim_channels}

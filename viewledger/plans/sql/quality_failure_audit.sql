WITH fact AS {fact_projection}
(SELECT 'unique_performance_pk' AS check_name, * FROM fact QUALIFY count(performance_pk) OVER (PARTITION BY performance_pk) > 1)
UNION ALL SELECT 'not_null_performance_pk', * FROM fact WHERE performance_pk IS NULL
UNION ALL SELECT 'not_null_video_id', * FROM fact WHERE video_id IS NULL
UNION ALL SELECT 'not_null_channel_id', * FROM fact WHERE channel_id IS NULL
UNION ALL SELECT 'not_null_snapshot_date', * FROM fact WHERE snapshot_date IS NULL
UNION ALL SELECT 'relationships_video_id', * FROM fact ANTI JOIN {dim_videos} USING (video_id) WHERE video_id IS NOT NULL
UNION ALL SELECT 'relationships_channel_id', * FROM fact ANTI JOIN {dim_channels} USING (channel_id)
    WHERE channel_id IS NOT NULL
UNION ALL SELECT 'non_negative_views', * FROM fact WHERE cumulative_views < 0 OR daily_views < 0
UNION ALL SELECT 'snapshot_date_not_future', * FROM fact WHERE snapshot_date > DATE '2026-10-04'

WITH fact AS {fact_projection}
SELECT *, failures = 0 AS passed FROM (
    SELECT 'unique_performance_pk' AS check_name, count(*) AS failures
        FROM (SELECT performance_pk FROM fact GROUP BY ALL HAVING count(performance_pk) > 1)
    UNION ALL SELECT 'not_null_performance_pk', count(*) - count(performance_pk) FROM fact
    UNION ALL SELECT 'not_null_video_id', count(*) - count(video_id) FROM fact
    UNION ALL SELECT 'not_null_channel_id', count(*) - count(channel_id) FROM fact
    UNION ALL SELECT 'not_null_snapshot_date', count(*) - count(snapshot_date) FROM fact
    UNION ALL SELECT 'relationships_video_id', count(video_id) FROM fact ANTI JOIN {dim_videos} USING (video_id)
    UNION ALL SELECT 'relationships_channel_id', count(channel_id) FROM fact ANTI JOIN {dim_channels} USING (channel_id)
    UNION ALL SELECT 'non_negative_views', count(*) FROM {check_non_negative_views}
    UNION ALL SELECT 'snapshot_date_not_future', count(*) FROM {check_not_future}
)

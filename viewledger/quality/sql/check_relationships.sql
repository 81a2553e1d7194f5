WITH keys AS (SELECT performance_pk, video_id, channel_id, snapshot_date FROM {fact_projection})
SELECT 'video_id' AS column_name, * FROM keys ANTI JOIN {dim_videos over earlier_raw} USING (video_id)
WHERE video_id IS NOT NULL
UNION ALL
SELECT 'channel_id', * FROM keys ANTI JOIN {dim_channels over earlier_raw} USING (channel_id)
WHERE channel_id IS NOT NULL

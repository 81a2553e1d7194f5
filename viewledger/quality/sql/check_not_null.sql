WITH keys AS (SELECT performance_pk, video_id, channel_id, snapshot_date FROM {fact_projection})
SELECT 'performance_pk' AS column_name, * FROM keys WHERE performance_pk IS NULL
UNION ALL SELECT 'video_id', * FROM keys WHERE video_id IS NULL
UNION ALL SELECT 'channel_id', * FROM keys WHERE channel_id IS NULL
UNION ALL SELECT 'snapshot_date', * FROM keys WHERE snapshot_date IS NULL

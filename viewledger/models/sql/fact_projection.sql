SELECT md5(concat(video_id, '|', snapshot_date)) AS performance_pk, video_id, channel_id, snapshot_date,
    daily_views, daily_likes, daily_comments, view_count AS cumulative_views, like_count AS cumulative_likes,
    comment_count AS cumulative_comments, engagement_rate_pct
FROM {measured_snapshots}

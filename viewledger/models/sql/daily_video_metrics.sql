SELECT video_id, channel_id, video_title, channel_title, published_at, snapshot_date,
    view_count, like_count, comment_count, daily_views, daily_likes, daily_comments, engagement_rate_pct
FROM {measured_snapshots}

SELECT video_title, channel_title, daily_views, cumulative_views, engagement_rate_pct
FROM {latest_snapshot_filter}
JOIN (SELECT video_id, video_title FROM {dim_videos}) USING (video_id)
JOIN {dim_channels} USING (channel_id)
ORDER BY daily_views DESC, video_id, channel_title NULLS LAST
LIMIT 5

SELECT video_id, snapshot_date, view_count, like_count, comment_count, engagement_rate_pct FROM {measured_snapshots}

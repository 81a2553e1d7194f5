SELECT video_id, snapshot_date, daily_views, daily_likes, daily_comments FROM {measured_snapshots}

SELECT performance_pk, video_id, snapshot_date, cumulative_views, daily_views FROM {fact_projection}
WHERE least(cumulative_views, daily_views) < 0

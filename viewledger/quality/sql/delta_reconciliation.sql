SELECT video_id, count(*) AS snapshots,
    first(view_count ORDER BY snapshot_date) AS first_views, last(view_count ORDER BY snapshot_date) AS last_views,
    sum(daily_views)::BIGINT AS summed_daily_views,
    count(*) FILTER (view_count < previous_view_count) AS falls,
    sum(greatest(previous_view_count - view_count, 0))::BIGINT AS views_lost,
    max(snapshot_date) FILTER (view_count < previous_view_count) AS last_fall_date
FROM {dated_snapshots} GROUP BY ALL

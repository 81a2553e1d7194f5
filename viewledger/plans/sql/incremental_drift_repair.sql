WITH stored AS {merge_upsert}
SELECT drifted.*, if(stored.performance_pk IS NULL, 'missing', 'stale') AS drift,
    stored.daily_views AS stored_daily_views, stored.cumulative_views AS stored_cumulative_views
FROM (FROM {fact_projection} EXCEPT FROM stored) drifted
LEFT JOIN stored
    ON stored.video_id IS NOT DISTINCT FROM drifted.video_id
    AND stored.snapshot_date IS NOT DISTINCT FROM drifted.snapshot_date

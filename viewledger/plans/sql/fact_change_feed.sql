WITH earlier AS {fact_projection over earlier_raw}
SELECT changed.*, if(old.performance_pk IS NULL, 'inserted', 'updated') AS change_type,
    old.daily_views AS old_daily_views, old.cumulative_views AS old_cumulative_views
FROM (FROM {merge_upsert} EXCEPT FROM earlier) changed
LEFT JOIN earlier old
    ON old.video_id IS NOT DISTINCT FROM changed.video_id
    AND old.snapshot_date IS NOT DISTINCT FROM changed.snapshot_date

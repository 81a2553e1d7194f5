SELECT channel_id, (snapshot_date - published_at::DATE)::INT AS age_days, count(DISTINCT video_id) AS videos,
    quantile_cont(view_count::DOUBLE, 0.25) AS p25_views, quantile_cont(view_count::DOUBLE, 0.5) AS median_views,
    quantile_cont(view_count::DOUBLE, 0.75) AS p75_views
FROM {attributed_snapshots}
WHERE age_days BETWEEN 0 AND 28 AND view_count > 0
GROUP BY ALL

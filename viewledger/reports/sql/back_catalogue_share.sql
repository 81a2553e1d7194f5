WITH bands AS (
    SELECT channel_id, date_trunc('month', snapshot_date)::DATE AS month_start,
        CASE WHEN age > 365 THEN 'archive' WHEN age > 30 THEN 'catalogue' WHEN age > 7 THEN 'recent'
            WHEN age <= 7 THEN 'new' ELSE 'unknown' END AS age_band,
        count(DISTINCT video_id) AS videos, sum(daily_views)::BIGINT AS views_gained
    FROM (SELECT *, snapshot_date - published_at::DATE AS age FROM {attributed_snapshots})
    GROUP BY ALL
)
SELECT *, views_gained / nullif(sum(views_gained) OVER (PARTITION BY channel_id, month_start), 0) AS view_share
FROM bands

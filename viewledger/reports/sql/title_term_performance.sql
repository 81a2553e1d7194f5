SELECT term, count(*) AS videos, count(DISTINCT channel_id) AS channels,
    sum(daily_views)::BIGINT AS total_daily_views, median(view_count::DOUBLE) AS median_views
FROM (
    SELECT *, unnest(list_distinct(regexp_extract_all(lower(video_title), '[\pL\pM\p{Nd}]+'))) AS term
    FROM {newest_attributed_snapshots}
)
GROUP BY term HAVING videos >= 3

WITH listed AS (
    SELECT *, if(list_count(topic_categories) > 0, list_distinct(topic_categories), [NULL]) AS categories
    FROM {attributed_snapshots}
)
SELECT snapshot_date, category, count(DISTINCT video_id) AS videos, count(DISTINCT channel_id) AS channels,
    sum(daily_views)::BIGINT AS views_gained, sum(daily_views / len(categories)) AS attributed_views
FROM (SELECT *, unnest(categories) AS category FROM listed)
GROUP BY ALL

WITH snapshots AS (
    SELECT s.*, coalesce(topic, 'unassigned') AS topic
    FROM {attributed_snapshots} s
    LEFT JOIN (SELECT channel_id, min(topic) AS topic FROM {channel_roster_scan} GROUP BY ALL) USING (channel_id)
)
SELECT CASE grouping(topic, channel_id) WHEN 0 THEN 'channel' WHEN 1 THEN 'topic' ELSE 'total' END AS grain,
    topic, channel_id, count(DISTINCT channel_id) AS channels, count(DISTINCT video_id) AS videos,
    sum(daily_views)::BIGINT AS views_gained, sum(daily_likes)::BIGINT AS likes_gained,
    sum(daily_comments)::BIGINT AS comments_gained
FROM snapshots GROUP BY ROLLUP (topic, channel_id) HAVING count(*) > 0

WITH videos AS (
    SELECT video_id, last(channel_id ORDER BY snapshot_date) AS channel_id,
        last(video_title ORDER BY snapshot_date) AS video_title,
        sum(if(days_ago < 7, daily_views, 0))::BIGINT AS recent_views,
        sum(if(days_ago BETWEEN 7 AND 13, daily_views, 0))::BIGINT AS prior_views
    FROM (SELECT *, max(snapshot_date) OVER () - snapshot_date AS days_ago FROM {dated_snapshots})
    GROUP BY video_id
)
SELECT (row_number() OVER (ORDER BY recent_views - prior_views DESC, video_id))::INT AS place, *,
    recent_views - prior_views AS acceleration
FROM videos WHERE recent_views > prior_views
QUALIFY place <= 100

-- Staging with the previous snapshot, the gains and the rate, which is rounded in whole numbers.
WITH lagged AS (
    SELECT *,
        lag(snapshot_date) OVER days AS previous_snapshot_date,
        lag(view_count) OVER days AS previous_view_count,
        lag(like_count) OVER days AS previous_like_count,
        lag(comment_count) OVER days AS previous_comment_count,
        like_count::HUGEINT + comment_count AS responses,
        nullif(view_count, 0)::HUGEINT AS views
    FROM {latest_ingest_dedup}
    WINDOW days AS (PARTITION BY video_id ORDER BY snapshot_date NULLS LAST)
)
SELECT * EXCLUDE (responses, views),
    greatest(view_count - previous_view_count, 0) AS daily_views,
    greatest(like_count - previous_like_count, 0) AS daily_likes,
    greatest(comment_count - previous_comment_count, 0) AS daily_comments,
    (sign(responses) * sign(views) * ((2000000 * abs(responses) + abs(views)) // (2 * abs(views))))::DOUBLE / 10000
        AS engagement_rate_pct
FROM lagged

WITH kept AS {newest_attributed_snapshots},
titles AS (
    SELECT channel_id, channel_title FROM kept WHERE channel_title IS NOT NULL
    GROUP BY channel_id, channel_title
    QUALIFY 1 = row_number() OVER (PARTITION BY channel_id ORDER BY count(*) DESC, channel_title)
), totals AS (
    SELECT channel_id, count(*) AS active_videos, sum(daily_views)::BIGINT AS total_daily_views,
        sum(view_count)::BIGINT AS total_channel_views,
        CASE WHEN sum(view_count) > 0 THEN 100 * (sum(like_count) + sum(comment_count)) / sum(view_count) END
            AS weighted_engagement_pct
    FROM kept GROUP BY channel_id
)
SELECT channel_id, channel_title, totals.* EXCLUDE (channel_id),
    total_daily_views / nullif(sum(total_daily_views) OVER (), 0) AS view_share,
    rank() OVER (ORDER BY total_daily_views DESC) AS view_rank
FROM totals LEFT JOIN titles USING (channel_id)

-- The mean is rounded in whole ten-thousandths, since DuckDB averages decimals as doubles.
WITH titles AS (
    SELECT channel_title, count(DISTINCT video_id) AS active_videos, sum(daily_views)::BIGINT AS total_daily_views,
        sum(round(engagement_rate_pct * 10000)::HUGEINT) AS steps, nullif(count(engagement_rate_pct), 0) AS rates,
        sum(cumulative_views)::BIGINT AS total_channel_views
    FROM {latest_snapshot_filter} JOIN {dim_channels} USING (channel_id)
    GROUP BY ALL
)
SELECT channel_title, active_videos, total_daily_views,
    (sign(steps) * ((abs(steps) + 5 * rates) // (10 * rates)))::DOUBLE / 1000 AS avg_engagement_rate_pct,
    total_channel_views
FROM titles
ORDER BY total_daily_views DESC, channel_title NULLS LAST

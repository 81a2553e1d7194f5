WITH snapshots AS (
    SELECT *, date_trunc('week', snapshot_date)::DATE AS week_start,
        snapshot_date = max(snapshot_date)
            OVER (PARTITION BY video_id, channel_id, date_trunc('week', snapshot_date)) AS closes
    FROM {attributed_snapshots}
), weeks AS (
    SELECT channel_id, week_start, count(DISTINCT video_id) AS active_videos,
        sum(daily_views)::BIGINT AS views_gained, sum(daily_likes)::BIGINT AS likes_gained,
        sum(daily_comments)::BIGINT AS comments_gained, (sum(view_count) FILTER (closes))::BIGINT AS closing_views
    FROM snapshots GROUP BY ALL
)
SELECT this.*, this.views_gained / nullif(past.views_gained, 0) AS growth_ratio
FROM weeks this LEFT JOIN weeks past ON past.channel_id = this.channel_id AND past.week_start = this.week_start - 7

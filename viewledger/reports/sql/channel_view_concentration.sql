WITH ranked AS (
    SELECT channel_id, view_count::HUGEINT AS views, row_number() OVER hits AS place,
        sum(view_count) OVER (hits ROWS UNBOUNDED PRECEDING) AS so_far,
        count(*) OVER (PARTITION BY channel_id) AS videos, sum(view_count) OVER (PARTITION BY channel_id) AS total
    FROM {newest_attributed_snapshots}
    WHERE view_count > 0
    WINDOW hits AS (PARTITION BY channel_id ORDER BY view_count DESC, video_id)
)
SELECT channel_id, videos, total::BIGINT AS total_views, max(views) / total AS top_video_share,
    min(place) FILTER (5 * so_far >= 4 * total) AS videos_for_80_pct,
    sum((videos + 1 - 2 * place) * views) / (videos * total) AS gini
FROM ranked GROUP BY channel_id, videos, total

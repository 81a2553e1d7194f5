WITH uploads AS (
    SELECT channel_id, isodow(published_at)::INT AS weekday, hour(published_at)::INT AS hour,
        (epoch_us(published_at) - lag(epoch_us(published_at)) OVER (PARTITION BY channel_id ORDER BY published_at))
            / 3600e6 AS gap,
        count(*) OVER (PARTITION BY channel_id, isodow(published_at)) AS on_weekday,
        count(*) OVER (PARTITION BY channel_id, hour(published_at)) AS in_hour
    FROM {dim_videos}
    WHERE video_id IS NOT NULL AND channel_id IS NOT NULL AND published_at IS NOT NULL
)
SELECT channel_id, count(*) AS uploads, median(gap) AS median_gap_hours, max(gap) AS longest_gap_hours,
    first(weekday ORDER BY on_weekday DESC, weekday) AS usual_weekday,
    first(hour ORDER BY in_hour DESC, hour) AS usual_hour
FROM uploads GROUP BY ALL

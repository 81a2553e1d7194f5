WITH ranked AS (
    SELECT channel_id, snapshot_date,
        (row_number() OVER (PARTITION BY channel_id, snapshot_date ORDER BY daily_views DESC, video_id))::INT AS place,
        video_id, video_title, daily_views
    FROM {attributed_snapshots} WHERE daily_views > 0
)
SELECT today.*, past.place AS previous_place
FROM ranked today
LEFT JOIN ranked past
    ON past.channel_id = today.channel_id AND past.video_id = today.video_id
    AND past.snapshot_date = today.snapshot_date - 1
WHERE today.place <= 5

SELECT snapshot_date,
    (row_number() OVER (PARTITION BY snapshot_date ORDER BY daily_views DESC, video_id))::INT AS place,
    video_id, channel_id, video_title, daily_views
FROM {dated_snapshots}
QUALIFY place <= 5

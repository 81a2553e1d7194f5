SELECT video_id, snapshot_date, view_count, like_count, comment_count,
    previous_snapshot_date, previous_view_count, previous_like_count, previous_comment_count
FROM {measured_snapshots}

SELECT * FROM {measured_snapshots} WHERE video_id IS NOT NULL AND snapshot_date IS NOT NULL

SELECT * FROM {dated_snapshots} WHERE channel_id IS NOT NULL

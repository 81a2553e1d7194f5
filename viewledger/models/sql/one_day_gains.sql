WITH trusted AS (
    SELECT * FROM {dated_snapshots}
    WHERE view_count > 0 AND epoch_us(extracted_at) // 86400000000 = snapshot_date - DATE '1970-01-01'
)
SELECT today.* FROM trusted today
JOIN trusted yesterday ON yesterday.video_id = today.video_id AND yesterday.snapshot_date = today.snapshot_date - 1

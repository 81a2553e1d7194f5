SELECT * FROM video_records
UNION ALL BY NAME
SELECT * EXCLUDE (call_id, item_no) FROM {video_details_flatten}

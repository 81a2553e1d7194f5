SELECT config_path, execution_date, records.* EXCLUDE (call_id, item_no)
FROM (SELECT config_path, execution_date FROM {extract_run_summary} WHERE status = 'SUCCESS')
JOIN {run_entries} USING (config_path, execution_date)
JOIN {answered_batches} USING (execution_date, playlist_id)
JOIN {video_details_flatten} records USING (call_id)

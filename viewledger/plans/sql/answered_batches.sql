SELECT b.*, call_id FROM {id_batching} b
LEFT JOIN {answered_requests} r
    ON endpoint = 'videos' AND answer IS NOT NULL AND r.execution_date = b.execution_date AND subject = video_ids

SELECT performance_pk, video_id, snapshot_date FROM {fact_projection}

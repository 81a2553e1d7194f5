SELECT performance_pk, video_id, snapshot_date FROM {fact_projection} WHERE snapshot_date > DATE '2026-10-04'

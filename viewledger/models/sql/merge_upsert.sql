SELECT * EXCLUDE (run) FROM (
    SELECT *, 1 AS run FROM {fact_projection over earlier_raw}
    UNION ALL
    SELECT *, 2 FROM {lookback_filter}
)
QUALIFY run = max(run) OVER (PARTITION BY video_id, snapshot_date)

SELECT raw_payload, execution_date, ingested_at, source_file,
    CASE
        WHEN reason IS NOT NULL THEN if(execution_date >= DATE '2026-09-22', 'kept', 'archived')
        WHEN snapshot_date IS NULL OR snapshot_date >= DATE '2026-09-22' THEN 'kept'
        WHEN snapshot_date = max(snapshot_date) FILTER (reason IS NULL AND snapshot_date < DATE '2026-09-22')
            OVER (PARTITION BY video_id) THEN 'kept'
        ELSE 'archived'
    END AS tier
FROM {classified_raw}

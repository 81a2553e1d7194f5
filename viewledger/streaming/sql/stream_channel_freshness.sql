SELECT channel_id, count(*) AS rows_received, max(ingested_at) AS newest_ingested_at,
    max(snapshot_date) AS newest_snapshot_date,
    CASE
        WHEN max(clock) > max(ingested_at) + INTERVAL 48 HOUR THEN 'error'
        WHEN max(clock) > max(ingested_at) + INTERVAL 24 HOUR THEN 'warn'
        ELSE 'pass'
    END AS status
FROM (SELECT *, max(ingested_at) OVER () AS clock FROM {classified_raw})
WHERE reason IS NULL AND channel_id IS NOT NULL
GROUP BY channel_id

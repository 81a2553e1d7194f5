WITH spans AS (
    SELECT channel_id, snapshot_date,
        lead(snapshot_date) OVER (PARTITION BY video_id ORDER BY snapshot_date) - snapshot_date AS days
    FROM {attributed_snapshots}
)
SELECT channel_id, snapshot_date + later::INT AS calendar_date, count(*) FILTER (later = 0) AS videos_seen,
    count(*) FILTER (later > 0) AS videos_missing, avg((later = 0)::INT) AS coverage
FROM (SELECT *, unnest(range(coalesce(days, 1))) AS later FROM spans)
GROUP BY ALL

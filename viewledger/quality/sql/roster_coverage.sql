WITH listed AS (
    SELECT channel_id, count(*) AS entries FROM {channel_roster_scan} WHERE channel_id IS NOT NULL GROUP BY ALL
), loaded AS (
    SELECT channel_id, count(DISTINCT video_id) AS videos, max(snapshot_date) AS last_snapshot_date
    FROM {attributed_snapshots} GROUP BY ALL
)
SELECT channel_id, coalesce(entries, 0) AS roster_entries, coalesce(videos, 0) AS tracked_videos, last_snapshot_date,
    CASE
        WHEN entries IS NULL THEN 'unlisted'
        WHEN videos IS NULL THEN 'never_loaded'
        WHEN last_snapshot_date < max(last_snapshot_date) OVER () THEN 'stale'
        ELSE 'current'
    END AS status
FROM listed FULL JOIN loaded USING (channel_id)

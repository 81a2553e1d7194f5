WITH runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY video_id ORDER BY snapshot_date)
        - row_number() OVER (PARTITION BY video_id, video_title, channel_id ORDER BY snapshot_date) AS run
    FROM {attributed_snapshots}
    WHERE video_title IS NOT NULL
), versions AS (
    SELECT video_id, video_title, channel_id, run, min(snapshot_date) AS valid_from, count(*) AS snapshots
    FROM runs GROUP BY ALL
)
SELECT video_id, (row_number() OVER periods)::INT AS version_no, video_title, channel_id, valid_from,
    lead(valid_from) OVER periods AS valid_to, snapshots
FROM versions
WINDOW periods AS (PARTITION BY video_id ORDER BY valid_from)

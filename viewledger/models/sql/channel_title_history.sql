WITH snapshots AS {attributed_snapshots},
days AS (
    SELECT channel_id, snapshot_date, channel_title FROM snapshots
    WHERE channel_title IS NOT NULL
    GROUP BY channel_id, snapshot_date, channel_title
    QUALIFY 1 = row_number() OVER (PARTITION BY channel_id, snapshot_date ORDER BY count(*) DESC, channel_title)
), renames AS (
    SELECT * FROM days
    QUALIFY channel_title IS DISTINCT FROM lag(channel_title) OVER (PARTITION BY channel_id ORDER BY snapshot_date)
), versions AS (
    SELECT channel_id, (row_number() OVER periods)::INT AS version_no, channel_title, snapshot_date AS valid_from,
        lead(snapshot_date) OVER periods AS valid_to
    FROM renames
    WINDOW periods AS (PARTITION BY channel_id ORDER BY snapshot_date)
)
SELECT v.*, sum(daily_views)::BIGINT AS views_gained
FROM versions v
JOIN snapshots s ON s.channel_id = v.channel_id
    AND snapshot_date >= valid_from AND snapshot_date < coalesce(valid_to, DATE 'infinity')
GROUP BY ALL

WITH days AS (
    SELECT channel_id, snapshot_date, sum(daily_views)::BIGINT AS total_daily_views
    FROM {attributed_snapshots} GROUP BY ALL
), weeks AS (
    SELECT today.*, sum(past.total_daily_views)::BIGINT AS views_7d, count(*)::INT AS days_7d
    FROM days today
    JOIN days past ON past.channel_id = today.channel_id AND today.snapshot_date - past.snapshot_date BETWEEN 0 AND 6
    GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY snapshot_date ORDER BY views_7d DESC) AS rank_7d FROM weeks
)
SELECT today.*, past.rank_7d - today.rank_7d AS rank_gain
FROM ranked today
LEFT JOIN ranked past ON past.channel_id = today.channel_id AND past.snapshot_date = today.snapshot_date - 7

WITH RECURSIVE steps AS (
    SELECT video_id, snapshot_date, (snapshot_date - previous_snapshot_date)::INT AS gap_days,
        daily_views / gap_days AS rate, pow(0.5, gap_days / 7) AS w,
        row_number() OVER (PARTITION BY video_id ORDER BY snapshot_date) AS n
    FROM {dated_snapshots} WHERE previous_snapshot_date IS NOT NULL
), smoothed AS (
    SELECT video_id, snapshot_date, gap_days, n, rate AS smoothed_views FROM steps WHERE n = 1
    UNION ALL
    SELECT s.video_id, s.snapshot_date, s.gap_days, s.n, w * smoothed_views + (1 - w) * rate
    FROM smoothed JOIN steps s ON s.video_id = smoothed.video_id AND s.n = smoothed.n + 1
)
SELECT * EXCLUDE (n) FROM smoothed

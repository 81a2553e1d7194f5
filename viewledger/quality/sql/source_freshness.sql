WITH checks AS (
    SELECT checked_at, (SELECT max(ingested_at) FROM raw_videos WHERE ingested_at <= checked_at) AS newest_ingested_at
    FROM generate_series(TIMESTAMP '2026-09-01', TIMESTAMP '2026-10-08', INTERVAL 1 HOUR) hours(checked_at)
)
SELECT *, (epoch_us(checked_at) - epoch_us(newest_ingested_at)) / 3600e6 AS age_hours,
    CASE WHEN age_hours IS NULL OR age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM checks

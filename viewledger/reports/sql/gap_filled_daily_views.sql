WITH spans AS (
    SELECT *, coalesce(snapshot_date - previous_snapshot_date, 1) AS n FROM {dated_snapshots}
)
SELECT video_id, snapshot_date - (n - nth)::INT AS calendar_date, nth = n AS is_observed,
    daily_views // n + (nth > n - daily_views % n)::INT AS filled_views
FROM (SELECT *, unnest(generate_series(1, n)) AS nth FROM spans)

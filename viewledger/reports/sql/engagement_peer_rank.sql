WITH kept AS (
    SELECT video_id, channel_id, engagement_rate_pct, length(view_count::VARCHAR)::INT AS reach_band
    FROM {newest_attributed_snapshots} WHERE view_count > 0
)
SELECT *,
    (rank() OVER (PARTITION BY channel_id ORDER BY engagement_rate_pct) - 1)
        / nullif(count(*) OVER (PARTITION BY channel_id) - 1, 0) AS channel_percentile,
    (rank() OVER (PARTITION BY reach_band ORDER BY engagement_rate_pct) - 1)
        / nullif(count(*) OVER (PARTITION BY reach_band) - 1, 0) AS band_percentile
FROM kept

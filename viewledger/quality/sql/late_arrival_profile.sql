WITH snapshots AS (
    SELECT video_id, snapshot_date, min(copy.ingested_at) AS seen_at,
        min(copy.ingested_at) FILTER (
            copy.view_count = kept.view_count AND copy.like_count = kept.like_count
            AND copy.comment_count = kept.comment_count
        ) AS settled_at
    FROM {latest_ingest_dedup} kept JOIN {staging_typed_projection} copy USING (video_id, snapshot_date)
    GROUP BY ALL
), profile AS (
    SELECT (settled_at::DATE - snapshot_date)::INT AS days_late, count(*) AS snapshots,
        count(*) FILTER (seen_at < settled_at) AS restated
    FROM snapshots GROUP BY ALL
)
SELECT *, sum(snapshots) OVER (ORDER BY days_late) / sum(snapshots) OVER () AS cumulative_share FROM profile

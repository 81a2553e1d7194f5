WITH copies AS (
    SELECT video_id, snapshot_date, count(*) AS raw_rows,
        count(DISTINCT (view_count, like_count, comment_count)) AS versions, count(DISTINCT ingested_at) AS loads,
        min(view_count) AS min_views, max(view_count) AS max_views
    FROM {staging_typed_projection} GROUP BY ALL
)
SELECT copies.*, view_count AS kept_views, source_file AS kept_source_file
FROM copies JOIN {latest_ingest_dedup} USING (video_id, snapshot_date)
WHERE versions > 1

SELECT execution_date, ingested_at, count(DISTINCT source_file) AS files_loaded,
    count(DISTINCT source_file) FILTER (first_loaded < ingested_at) AS files_reloaded,
    count(*) AS rows_loaded, 'SUCCESS' AS status
FROM (SELECT *, min(ingested_at) OVER (PARTITION BY source_file) AS first_loaded FROM raw_videos)
GROUP BY ALL

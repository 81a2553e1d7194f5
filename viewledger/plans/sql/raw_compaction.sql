SELECT raw_payload, execution_date, source_file,
    max(raw.ingested_at) AS ingested_at, min(raw.ingested_at) AS first_ingested_at, count(*) AS copies
FROM raw_videos raw GROUP BY ALL

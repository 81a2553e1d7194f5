-- The raw table as the first of two modelling runs sees it.
SELECT * FROM raw_videos WHERE ingested_at < TIMESTAMP '2026-09-28'

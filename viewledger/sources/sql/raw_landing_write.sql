SELECT snapshot_date::DATE AS execution_date, * FROM video_records
WHERE regexp_full_match(snapshot_date, '\d{4}-\d\d-\d\d') AND try_cast(snapshot_date AS DATE) IS NOT NULL

SELECT raw_payload, execution_date, ingested_at, source_file, reason FROM {classified_raw} WHERE reason IS NOT NULL

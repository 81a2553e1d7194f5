-- The raw rows that name no channel which the rosters have dropped.
SELECT raw_payload, execution_date, ingested_at, source_file FROM {classified_raw}
ANTI JOIN (SELECT channel_id FROM {roster_coverage} WHERE status = 'unlisted') USING (channel_id)

-- Every roster entry on every extraction date, with its playlist if the lookup gave one.
SELECT * FROM (
    SELECT *, unnest((SELECT list(DISTINCT execution_date) FROM channel_responses)) AS execution_date
    FROM (SELECT config_path FROM roster_files) LEFT JOIN {channel_roster_scan} USING (config_path)
)
LEFT JOIN {uploads_playlist_resolve} USING (execution_date, channel_id)

SELECT config_path, execution_date, entry_no, channel_id,
    CASE
        WHEN problem IS NOT NULL THEN 'roster'
        WHEN entry_no IS NULL THEN NULL
        WHEN playlist_id IS NULL THEN 'lookup'
        WHEN listed IS NULL THEN 'listing'
        WHEN spoilt THEN 'details'
    END AS failed_stage
FROM {entry_outcomes}
WHERE failed_stage IS NOT NULL

WITH runs AS (
    SELECT config_path, execution_date, count(entry_no) AS channel_count, sum(records) AS records,
        CASE
            WHEN count(problem) > 0 THEN 'roster'
            WHEN count(playlist_id) < count(entry_no) THEN 'lookup'
            WHEN count(listed) < count(entry_no) THEN 'listing'
            WHEN bool_or(spoilt) THEN 'details'
        END AS failed_stage
    FROM {entry_outcomes}
    GROUP BY config_path, execution_date
)
SELECT config_path, execution_date, if(failed_stage IS NULL, 'SUCCESS', 'FAILED') AS status, failed_stage,
    channel_count, if(failed_stage IS NULL, coalesce(records, 0), 0)::BIGINT AS records_extracted
FROM runs

-- Every entry of every run, with whether its playlist was listed and its details were spoilt.
WITH listings AS (
    SELECT execution_date, playlist_id, true AS listed FROM (
        FROM {complete_walks}
        EXCEPT
        SELECT execution_date, playlist_id FROM {playlist_items_flatten} WHERE video_id IS NULL
    )
), details AS (
    SELECT execution_date, playlist_id,
        bool_or(call_id IS NULL OR problem IS NOT NULL) AS spoilt, count(item_no) AS records
    FROM {answered_batches} LEFT JOIN {detail_items} USING (call_id)
    GROUP BY ALL
)
SELECT * FROM {run_entries}
LEFT JOIN listings USING (execution_date, playlist_id)
LEFT JOIN details USING (execution_date, playlist_id)

WITH channels AS (
    SELECT channel_id, min(name) AS name FROM {channel_roster_scan} WHERE channel_id IS NOT NULL GROUP BY ALL
), listed AS (
    SELECT execution_date, playlist_id, count(item_no) AS video_count, count(DISTINCT video_id) AS distinct_videos
    FROM {complete_walks} LEFT JOIN {playlist_items_flatten} USING (execution_date, playlist_id)
    GROUP BY ALL
)
SELECT execution_date, channel_id, name, video_count, distinct_videos
FROM (SELECT *, unnest((SELECT list(DISTINCT execution_date) FROM channel_responses)) AS execution_date FROM channels)
LEFT JOIN {uploads_playlist_resolve} USING (execution_date, channel_id)
LEFT JOIN listed USING (execution_date, playlist_id)

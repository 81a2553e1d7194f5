-- The calls of all endpoints, numbered within their request.
SELECT *, row_number() OVER (PARTITION BY endpoint, execution_date, subject, page_token ORDER BY call_id) AS attempt
FROM (
    SELECT 'channels' AS endpoint, * RENAME (channel_id AS subject) FROM channel_responses
    UNION ALL BY NAME
    SELECT 'playlists' AS endpoint, * RENAME (playlist_id AS subject) FROM playlist_responses
    UNION ALL BY NAME
    SELECT 'videos' AS endpoint, * RENAME (video_ids AS subject) FROM video_responses
)

WITH listings AS (
    SELECT call_id, unnest(list_distinct(body ->> '$.items[*].contentDetails.videoId')) AS video_id,
        execution_date, playlist_id, called_at AS listed_at
    FROM playlist_responses WHERE http_status = 200 AND json_valid(body)
), details AS (
    SELECT execution_date, called_at, unnest(body ->> '$.items[*].id') AS video_id
    FROM video_responses WHERE http_status = 200 AND json_valid(body)
)
SELECT * FROM listings
ANTI JOIN details ON details.execution_date = listings.execution_date AND details.video_id = listings.video_id
    AND called_at BETWEEN listed_at AND listed_at + INTERVAL 30 MINUTE

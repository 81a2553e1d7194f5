SELECT execution_date, subject AS channel_id,
    CASE
        WHEN answer IS NULL THEN 'unanswered'
        WHEN coalesce(json_array_length(answer, '$.items'), 0) = 0 THEN 'not_found'
        WHEN uploads IS NULL THEN 'no_playlist'
        ELSE 'ok'
    END AS status,
    uploads AS playlist_id, attempt::INT AS attempts
FROM (SELECT *, answer ->> '$.items[0].contentDetails.relatedPlaylists.uploads' AS uploads FROM {answered_requests})
WHERE endpoint = 'channels'

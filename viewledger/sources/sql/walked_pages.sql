WITH RECURSIVE pages AS (
    SELECT execution_date, subject AS playlist_id, page_token, call_id, answer,
        coalesce(json_array_length(answer, '$.items'), 0)::INT AS item_count,
        nullif(answer ->> '$.nextPageToken', '') AS next_token
    FROM {answered_requests}
    WHERE endpoint = 'playlists' AND answer IS NOT NULL
), walk AS (
    SELECT DISTINCT execution_date, playlist_id, 1 AS page_no, NULL::VARCHAR AS page_token, []::VARCHAR[] AS asked
    FROM playlist_responses
    UNION ALL
    SELECT w.execution_date, w.playlist_id, page_no + 1, next_token, list_append(asked, next_token)
    FROM walk w
    JOIN pages p ON p.execution_date = w.execution_date AND p.playlist_id = w.playlist_id
        AND p.page_token IS NOT DISTINCT FROM w.page_token
    WHERE item_count > 0 AND next_token IS NOT NULL AND NOT list_contains(asked, next_token)
)
SELECT w.* EXCLUDE (asked), call_id, item_count,
    CASE
        WHEN call_id IS NULL THEN 'unanswered'
        WHEN item_count = 0 THEN 'empty'
        WHEN next_token IS NULL THEN 'last'
        WHEN list_contains(asked, next_token) THEN 'loop'
        ELSE 'more'
    END AS outcome,
    answer
FROM walk w
LEFT JOIN pages p ON p.execution_date = w.execution_date AND p.playlist_id = w.playlist_id
    AND p.page_token IS NOT DISTINCT FROM w.page_token

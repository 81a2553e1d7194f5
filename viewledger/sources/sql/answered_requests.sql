-- One row per request: its first success within five attempts, or else the last of those.
SELECT DISTINCT ON (endpoint, execution_date, subject, page_token) *,
    CASE WHEN http_status = 200 AND json_valid(body) THEN
        CASE WHEN json_type(body) = 'OBJECT' THEN body END
    END AS answer
FROM {numbered_calls}
WHERE attempt <= 5
ORDER BY endpoint, execution_date, subject, page_token, CASE WHEN http_status = 200 THEN attempt ELSE 100 - attempt END

WITH stops AS (
    SELECT execution_date, playlist_id, min(page_no) AS last_page FROM {playlist_items_flatten}
    WHERE published_at < TIMESTAMP '2026-01-01' GROUP BY ALL
), walks AS (
    SELECT p.execution_date, playlist_id,
        if(max(last_page) IS NULL, arg_max(outcome, page_no), 'cutoff') AS outcome,
        count(*) AS pages_requested, coalesce(sum(attempt), 0)::BIGINT AS quota_units
    FROM {paged_response_source} p
    LEFT JOIN stops USING (execution_date, playlist_id)
    LEFT JOIN {answered_requests} r ON endpoint = 'playlists' AND r.execution_date = p.execution_date
        AND subject = playlist_id AND r.page_token IS NOT DISTINCT FROM p.page_token
    WHERE page_no <= coalesce(last_page, page_no)
    GROUP BY ALL
)
SELECT walks.*, coalesce(found, 0) AS video_count FROM walks
LEFT JOIN (SELECT execution_date, playlist_id, count(*) AS found FROM {published_after_cutoff} GROUP BY ALL)
    USING (execution_date, playlist_id)

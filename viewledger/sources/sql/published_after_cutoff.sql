SELECT * FROM {playlist_items_flatten}
QUALIFY 0 = count(*) FILTER (published_at < TIMESTAMP '2026-01-01')
    OVER (PARTITION BY execution_date, playlist_id ORDER BY page_no, item_no)

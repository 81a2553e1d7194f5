SELECT execution_date, playlist_id, ((n + 49) // 50)::INT AS batch_no, count(*)::INT AS id_count,
    string_agg(video_id, ',' ORDER BY n) AS video_ids
FROM (
    SELECT *, row_number() OVER (PARTITION BY execution_date, playlist_id ORDER BY page_no, item_no) AS n
    FROM {playlist_items_flatten}
    WHERE video_id IS NOT NULL
)
GROUP BY ALL

WITH items AS (
    SELECT execution_date, playlist_id, page_no,
        generate_subscripts(answer -> '$.items[*]', 1)::INT AS item_no, unnest(answer -> '$.items[*]') AS item
    FROM {walked_pages}
), texts AS (
    SELECT *, item ->> '$.contentDetails.videoPublishedAt' AS published FROM items
)
SELECT execution_date, playlist_id, page_no, item_no, item ->> '$.contentDetails.videoId' AS video_id,
    CASE WHEN regexp_full_match(published, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?') THEN
        make_timestamp(epoch_us(try_cast(regexp_replace(published, '^(.{19}(\.\d+)?)$', '\1Z') AS TIMESTAMPTZ)))
    END AS published_at
FROM texts

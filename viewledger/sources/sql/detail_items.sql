WITH items AS (
    SELECT call_id, execution_date, called_at,
        generate_subscripts(answer -> '$.items[*]', 1)::INT AS item_no, unnest(answer -> '$.items[*]') AS item
    FROM {answered_requests}
    WHERE endpoint = 'videos'
), counted AS (
    SELECT *, list_transform(
        item ->> ['$.statistics.viewCount', '$.statistics.likeCount', '$.statistics.commentCount'],
        lambda text:
            CASE WHEN text IS NULL THEN 0 WHEN regexp_full_match(text, '[+-]?\d+') THEN try_cast(text AS BIGINT) END
    ) AS counters
    FROM items
)
SELECT call_id, item_no, item ->> '$.id' AS video_id,
    item ->> '$.snippet.channelId' AS channel_id, item ->> '$.snippet.channelTitle' AS channel_title,
    item ->> '$.snippet.title' AS title, item ->> '$.snippet.description' AS description,
    item ->> '$.snippet.publishedAt' AS published_at,
    counters[1] AS view_count, counters[2] AS like_count, counters[3] AS comment_count,
    item ->> '$.topicDetails.topicCategories[*]' AS topic_categories,
    execution_date::VARCHAR AS snapshot_date, strftime(called_at, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS extracted_at,
    CASE
        WHEN (item ->> '$.id') IS NULL THEN 'missing_id'
        WHEN list_count(counters) < 3 THEN 'bad_counter'
    END AS problem
FROM counted

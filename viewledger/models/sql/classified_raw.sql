-- Every raw row with its typed fields, and the reason it is unreadable, if any.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(raw_payload) THEN raw_payload END AS doc
    FROM raw_videos
), texts AS (
    SELECT *,
        doc ->> '$.view_count' AS views, doc ->> '$.like_count' AS likes, doc ->> '$.comment_count' AS comments,
        doc ->> '$.snapshot_date' AS day, doc ->> '$.published_at' AS published, doc ->> '$.extracted_at' AS extracted,
        '[+-]?\d+' AS whole, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?' AS moment
    FROM documents
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(views, whole) THEN try_cast(views AS BIGINT) END AS typed_views,
        CASE WHEN regexp_full_match(likes, whole) THEN try_cast(likes AS BIGINT) END AS typed_likes,
        CASE WHEN regexp_full_match(comments, whole) THEN try_cast(comments AS BIGINT) END AS typed_comments,
        CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') THEN try_cast(day AS DATE) END AS snapshot_date,
        CASE WHEN regexp_full_match(published, moment)
            THEN try_cast(regexp_extract(published, '^.{19}(\.\d+)?') AS TIMESTAMP) END AS published_at,
        CASE WHEN regexp_full_match(extracted, moment)
            THEN try_cast(regexp_replace(extracted, '^(.{19}(\.\d+)?)$', '\1Z') AS TIMESTAMPTZ) END AS extracted_at
    FROM texts
)
SELECT
    doc ->> '$.video_id' AS video_id,
    doc ->> '$.channel_id' AS channel_id,
    doc ->> '$.title' AS video_title,
    doc ->> '$.channel_title' AS channel_title,
    doc ->> '$.description' AS video_description,
    published_at,
    coalesce(typed_views, 0) AS view_count,
    coalesce(typed_likes, 0) AS like_count,
    coalesce(typed_comments, 0) AS comment_count,
    CASE WHEN json_type(doc, '$.topic_categories') = 'ARRAY'
        THEN doc ->> '$.topic_categories[*]' END AS topic_categories,
    snapshot_date, extracted_at, execution_date, ingested_at, source_file, raw_payload,
    CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN (views IS NOT NULL AND typed_views IS NULL) OR (likes IS NOT NULL AND typed_likes IS NULL)
            OR (comments IS NOT NULL AND typed_comments IS NULL) THEN 'bad_counter'
        WHEN day IS NOT NULL AND snapshot_date IS NULL THEN 'bad_date'
        WHEN (published IS NOT NULL AND published_at IS NULL)
            OR (extracted IS NOT NULL AND extracted_at IS NULL) THEN 'bad_time'
    END AS reason
FROM typed

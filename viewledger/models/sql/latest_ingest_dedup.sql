SELECT * FROM {staging_typed_projection}
QUALIFY 1 = row_number() OVER (
    PARTITION BY video_id, snapshot_date
    ORDER BY ingested_at DESC, extracted_at DESC NULLS LAST, source_file DESC, channel_id DESC NULLS LAST,
        video_title DESC NULLS LAST, channel_title DESC NULLS LAST, video_description DESC NULLS LAST,
        published_at DESC NULLS LAST, view_count DESC, like_count DESC, comment_count DESC,
        topic_categories DESC NULLS LAST, execution_date DESC
)

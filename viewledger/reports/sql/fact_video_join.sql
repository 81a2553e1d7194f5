SELECT fact.*, video_title, published_at FROM {fact_projection} fact JOIN {dim_videos} USING (video_id)

WITH observations AS (
    SELECT video_id, extracted_at, view_count, min(extracted_at) OVER (PARTITION BY video_id) AS first_observed
    FROM {staging_typed_projection}
    WHERE video_id IS NOT NULL AND extracted_at IS NOT NULL AND view_count > 0
)
SELECT video_id, milestone, extracted_at AS reached_at, view_count
FROM observations
JOIN (SELECT ('1' || repeat('0', zeros))::BIGINT AS milestone FROM range(3, 19) powers(zeros))
    ON view_count >= milestone
QUALIFY 1 = row_number() OVER (PARTITION BY video_id, milestone ORDER BY extracted_at, view_count DESC)
    AND first_observed < extracted_at

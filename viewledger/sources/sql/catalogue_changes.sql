WITH walks AS (
    SELECT *, lag(execution_date) OVER (PARTITION BY playlist_id ORDER BY execution_date) AS previous_date
    FROM {complete_walks}
    QUALIFY previous_date IS NOT NULL
), items AS (
    SELECT * FROM {playlist_items_flatten} WHERE video_id IS NOT NULL
), later AS (
    SELECT w.execution_date, w.playlist_id, video_id, previous_date
    FROM walks w JOIN items i ON i.playlist_id = w.playlist_id AND i.execution_date = w.execution_date
), earlier AS (
    SELECT w.execution_date, w.playlist_id, video_id, previous_date
    FROM walks w JOIN items i ON i.playlist_id = w.playlist_id AND i.execution_date = previous_date
)
SELECT *, 'added' AS change_type FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)

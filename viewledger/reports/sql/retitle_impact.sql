WITH changes AS (
    SELECT video_id, valid_from AS change_date,
        lag(video_title) OVER (PARTITION BY video_id ORDER BY version_no) AS old_title, video_title AS new_title
    FROM {video_title_history}
    QUALIFY old_title <> new_title
), weeks AS (
    SELECT changes.*,
        (count(*) FILTER (change_date - snapshot_date BETWEEN 1 AND 7))::INT AS days_before,
        avg(daily_views) FILTER (change_date - snapshot_date BETWEEN 1 AND 7) AS mean_before,
        (count(*) FILTER (snapshot_date - change_date BETWEEN 1 AND 7))::INT AS days_after,
        avg(daily_views) FILTER (snapshot_date - change_date BETWEEN 1 AND 7) AS mean_after
    FROM changes LEFT JOIN {one_day_gains} USING (video_id)
    GROUP BY ALL
)
SELECT *, mean_after / nullif(mean_before, 0) AS lift FROM weeks

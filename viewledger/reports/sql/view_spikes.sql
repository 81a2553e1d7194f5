WITH gains AS {one_day_gains}
SELECT today.video_id, today.snapshot_date, today.channel_id, today.daily_views,
    count(*)::INT AS baseline_days, median(past.daily_views::DOUBLE) AS baseline_median
FROM gains today
JOIN gains past ON past.video_id = today.video_id AND today.snapshot_date - past.snapshot_date BETWEEN 1 AND 14
GROUP BY ALL
HAVING today.daily_views >= 100 AND baseline_days >= 5 AND today.daily_views > 5 * baseline_median

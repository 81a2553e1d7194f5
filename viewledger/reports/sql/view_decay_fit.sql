SELECT video_id, count(*) AS points, exp(regr_intercept(ln(daily_views), ln(age))) AS initial_views,
    -regr_slope(ln(daily_views), ln(age)) AS decay, pow(corr(ln(daily_views), ln(age)), 2) AS r_squared
FROM (SELECT *, snapshot_date - published_at::DATE AS age FROM {one_day_gains})
WHERE daily_views > 0 AND age BETWEEN 2 AND 90
GROUP BY video_id
HAVING points >= 5 AND count(DISTINCT age) > 1 AND count(DISTINCT daily_views) > 1

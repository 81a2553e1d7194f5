SELECT endpoint, time_bucket(INTERVAL 5 MINUTE, called_at) - to_minutes(back) AS window_start, count(*) AS calls,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures,
    count(*) FILTER (http_status IN (403, 429)) AS throttled,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    avg((http_status IS DISTINCT FROM 200)::INT) AS failure_rate
FROM (SELECT *, unnest([0, 5]) AS back FROM {numbered_calls})
GROUP BY ALL

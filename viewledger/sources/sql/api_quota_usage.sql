WITH requests AS (
    SELECT execution_date, endpoint, subject, page_token, count(*) AS calls,
        count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed,
        count(*) FILTER (http_status = 200 AND attempt <= 5) = 0 AS lost
    FROM {numbered_calls} GROUP BY ALL
)
SELECT execution_date, endpoint, sum(calls)::BIGINT AS quota_units, sum(failed)::BIGINT AS failed_calls,
    count(*) AS requests, count(*) FILTER (lost) AS lost_requests,
    (sum(calls) - count(*) FILTER (NOT lost))::BIGINT AS wasted_units
FROM requests GROUP BY ALL

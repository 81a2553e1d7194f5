WITH RECURSIVE titles AS (
    SELECT channel_id, channel_title FROM {dim_channels} WHERE channel_id IS NOT NULL
), reached AS (
    SELECT channel_id, channel_id AS other FROM titles
    UNION
    SELECT reached.channel_id, linked.channel_id
    FROM reached JOIN titles own ON own.channel_id = other JOIN titles linked USING (channel_title)
)
SELECT reached.channel_id, min(other) AS group_id, count(DISTINCT other) AS group_channels,
    count(DISTINCT channel_title) AS group_titles
FROM reached JOIN titles ON titles.channel_id = other
GROUP BY ALL

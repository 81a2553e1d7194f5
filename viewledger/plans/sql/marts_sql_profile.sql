WITH profiles AS (
    UNPIVOT (SELECT 'dim_videos' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM {dim_videos})
    ON COLUMNS(* EXCLUDE (table_name))
    UNION ALL
    UNPIVOT (
        SELECT 'dim_channels' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM {dim_channels}
    ) ON COLUMNS(* EXCLUDE (table_name))
    UNION ALL
    UNPIVOT (
        SELECT 'fct_daily_video_performance' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
        FROM {fact_projection}
    ) ON COLUMNS(* EXCLUDE (table_name))
)
SELECT table_name, name AS column_name, value[1] AS row_count, value[1] - value[2] AS null_count, value[3] AS distinct_count
FROM profiles

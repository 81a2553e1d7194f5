"""Spark SQL for profiling mart columns, using the published table names."""

from viewledger import schemas

MARTS = {
    "dim_videos": schemas.DIM_VIDEOS,
    "dim_channels": schemas.DIM_CHANNELS,
    "fct_daily_video_performance": schemas.FACT,
}


def build_profile_sql() -> str:
    """Build a query for the row, null and exact distinct counts of every column. Empty tables are supported.

    Each column is scanned and aggregated separately. Multiple distinct counts in one aggregate would expand
    every row once per column, each time at the table's full width.
    """

    def build_column_sql(table: str, column: str) -> str:
        return (
            f"SELECT '{table}' AS table_name, '{column}' AS column_name, coalesce(sum(copies), 0) AS row_count, "
            "coalesce(sum(copies) FILTER (WHERE value IS NULL), 0) AS null_count, count(value) AS distinct_count "
            f"FROM (SELECT {column} AS value, count(*) AS copies FROM {table} GROUP BY {column})"
        )

    return " UNION ALL ".join(
        build_column_sql(table, column)
        for table, columns in MARTS.items()
        for column in columns
    )

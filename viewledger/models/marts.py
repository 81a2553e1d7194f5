"""The star schema: video and channel dimensions and the daily performance fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger import schemas
from viewledger.functions.measures import surrogate_key
from viewledger.operators.snapshots import latest_per_key


def build_video_dimension(metrics: DataFrame) -> DataFrame:
    """Build one row per video from its latest snapshot. A null snapshot date sorts as the latest."""
    versions = metrics.select(
        "video_id",
        "channel_id",
        "video_title",
        "published_at",
        F.col("snapshot_date").alias("metadata_last_updated_date"),
        F.col("snapshot_date").isNull().alias("undated"),
    )
    return latest_per_key(
        versions, ["video_id"], ["undated", "metadata_last_updated_date"]
    ).drop("undated")


def build_channel_dimension(metrics: DataFrame) -> DataFrame:
    """Build one row per channel and title, so `channel_id` alone is not a unique key."""
    return metrics.groupBy("channel_id", "channel_title").agg(
        F.min("published_at").alias("first_video_published_at"),
        F.max("published_at").alias("latest_video_published_at"),
        F.count_distinct("video_id").alias("total_tracked_videos"),
        F.max("snapshot_date").alias("last_telemetry_date"),
    )


def build_fact(metrics: DataFrame, *extra_cols: str) -> DataFrame:
    """Build one fact row per video and day, passing through any `extra_cols` from the metrics."""
    columns = {
        "performance_pk": surrogate_key(F.col("video_id"), F.col("snapshot_date")),
        "cumulative_views": F.col("view_count"),
        "cumulative_likes": F.col("like_count"),
        "cumulative_comments": F.col("comment_count"),
    }
    return metrics.withColumns(columns).select(*schemas.FACT, *extra_cols)

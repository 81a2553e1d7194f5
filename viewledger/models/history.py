"""SCD Type 2 history for video and channel titles, which the dimensions overwrite or store without validity dates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.models.metrics import filter_fully_keyed
from viewledger.operators.ranking import most_frequent
from viewledger.operators.snapshots import drop_null_rows, history_window


def video_title_history(metrics: DataFrame) -> DataFrame:
    """Return one row per period in which a video's title and channel were unchanged. `valid_to` is exclusive."""
    snapshots = drop_null_rows(filter_fully_keyed(metrics), "video_title")
    versions = (
        _with_version_no(snapshots, "video_id", F.struct("video_title", "channel_id"))
        .groupBy("video_id", "version_no", "video_title", "channel_id")
        .agg(
            F.min("snapshot_date").alias("valid_from"), F.count("*").alias("snapshots")
        )
    )
    return versions.select(
        "video_id",
        "version_no",
        "video_title",
        "channel_id",
        "valid_from",
        _valid_to("video_id"),
        "snapshots",
    )


def channel_title_history(metrics: DataFrame) -> DataFrame:
    """Return one row per period in which a channel's title was unchanged, with the views gained in that period.

    Each day uses the most frequent channel title among its videos. Days without a title are forward-filled.
    """
    daily_titles = (
        filter_fully_keyed(metrics)
        .groupBy("channel_id", "snapshot_date", "channel_title")
        .agg(F.count("*").alias("videos"), F.sum("daily_views").alias("views"))
        .groupBy("channel_id", "snapshot_date")
        .agg(
            most_frequent("channel_title", "videos").alias("channel_title"),
            F.sum("views").alias("views"),
        )
    )
    last_known_title = F.last("channel_title", ignorenulls=True).over(
        history_window("channel_id", "snapshot_date")
    )
    filled_titles = drop_null_rows(
        daily_titles.withColumn("channel_title", last_known_title), "channel_title"
    )
    versions = (
        _with_version_no(filled_titles, "channel_id", F.col("channel_title"))
        .groupBy("channel_id", "version_no", "channel_title")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            F.sum("views").alias("views_gained"),
        )
    )
    return versions.select(
        "channel_id",
        "version_no",
        "channel_title",
        "valid_from",
        _valid_to("channel_id"),
        "views_gained",
    )


def _with_version_no(df: DataFrame, key: str, tracked_value: Column) -> DataFrame:
    window = history_window(key, "snapshot_date")
    flagged = df.withColumn(
        "changed", ~tracked_value.eqNullSafe(F.lag(tracked_value).over(window))
    )
    return flagged.withColumn(
        "version_no", F.count_if("changed").over(window).cast("int")
    )


def _valid_to(key: str) -> Column:
    return (
        F.lead("valid_from")
        .over(Window.partitionBy(key).orderBy("version_no"))
        .alias("valid_to")
    )

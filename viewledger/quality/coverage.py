"""Audits of the daily metrics: missed extractions, view count decreases hidden by deltas, and roster coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.models.metrics import filter_fully_keyed, filter_valid_snapshot_keys
from viewledger.operators.snapshots import max_value_subquery, history_window
from viewledger.sources.roster import deduplicate_roster_channels


def channel_day_coverage(metrics: DataFrame) -> DataFrame:
    """Count seen and missing videos per channel and calendar day, including days with no loads.

    A video is missing on the days between consecutive snapshots, and is attributed to the earlier snapshot's channel.
    """
    last_day = F.date_sub(
        F.lead("snapshot_date").over(history_window("video_id", "snapshot_date")), 1
    )
    date_ranges = (
        filter_fully_keyed(metrics)
        .withColumn("last_day", F.coalesce(last_day, "snapshot_date"))
        .groupBy("channel_id", "snapshot_date", "last_day")
        .count()
    )
    has_snapshot = F.col("calendar_date") == F.col("snapshot_date")
    return (
        date_ranges.withColumn(
            "calendar_date", F.explode(F.sequence("snapshot_date", "last_day"))
        )
        .groupBy("channel_id", "calendar_date")
        .agg(
            F.sum(F.when(has_snapshot, F.col("count")).otherwise(0)).alias(
                "videos_seen"
            ),
            F.sum(F.when(has_snapshot, 0).otherwise(F.col("count"))).alias(
                "videos_missing"
            ),
        )
        .withColumn(
            "coverage",
            F.col("videos_seen") / (F.col("videos_seen") + F.col("videos_missing")),
        )
    )


def delta_reconciliation(metrics: DataFrame) -> DataFrame:
    """Reconcile each video's summed deltas with its view count. They differ by any decreases, which deltas exclude."""
    views_decreased = F.col("view_count") < F.col("previous_view_count")
    return (
        filter_valid_snapshot_keys(metrics)
        .groupBy("video_id")
        .agg(
            F.count("*").alias("snapshots"),
            F.min_by("view_count", "snapshot_date").alias("first_views"),
            F.max_by("view_count", "snapshot_date").alias("last_views"),
            F.sum("daily_views").alias("summed_daily_views"),
            F.count_if(views_decreased).alias("falls"),
            F.sum(
                F.when(
                    views_decreased, F.col("previous_view_count") - F.col("view_count")
                ).otherwise(0)
            ).alias("views_lost"),
            F.max(F.when(views_decreased, F.col("snapshot_date"))).alias(
                "last_fall_date"
            ),
        )
    )


def roster_coverage(metrics: DataFrame, roster: DataFrame) -> DataFrame:
    """Classify every rostered or loaded channel as 'current', 'stale', 'never_loaded' or 'unlisted'."""
    snapshots = filter_fully_keyed(metrics)
    loaded_channels = snapshots.groupBy("channel_id").agg(
        F.count_distinct("video_id").alias("tracked_videos"),
        F.max("snapshot_date").alias("last_snapshot_date"),
    )
    status = (
        F.when(F.col("roster_entries") == 0, "unlisted")
        .when(F.col("tracked_videos") == 0, "never_loaded")
        .when(F.col("last_snapshot_date") < max_value_subquery(snapshots), "stale")
        .otherwise("current")
    )
    return (
        deduplicate_roster_channels(roster)
        .join(loaded_channels, "channel_id", "full")
        .fillna(0, ["roster_entries", "tracked_videos"])
        .select(
            "channel_id",
            "roster_entries",
            "tracked_videos",
            "last_snapshot_date",
            status.alias("status"),
        )
    )

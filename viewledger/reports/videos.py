"""Video rankings built from the daily metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.models.metrics import filter_fully_keyed, filter_valid_snapshot_keys
from viewledger.operators.joins import join_lookup
from viewledger.operators.ranking import compute_rank_counts, top_per_group
from viewledger.operators.snapshots import (
    drop_null_rows,
    max_value_subquery,
    filter_latest_date,
    history_window,
)
from viewledger.storage import materialize

CHART_SIZE = 5
TRENDING_SIZE = 100
_RATE_STEP = 0.0001
_PEER_GROUPS = {"channel_id": "channel_percentile", "reach_band": "band_percentile"}


def daily_views_desc_order() -> list[Column]:
    return [F.desc("daily_views"), F.asc("video_id")]


def top_videos_per_channel(metrics: DataFrame, k: int = CHART_SIZE) -> DataFrame:
    """Return the top k videos by daily views per channel and day, with each video's previous-day rank.

    The previous rank may be far outside the top k. It is computed by counting higher-ranked videos, which needs
    at most k comparisons per row, whereas ranking all of a channel's videos for a day would run in a single task.
    """
    video_window = history_window("video_id", "snapshot_date")
    has_previous_day = (
        F.lag("snapshot_date").over(video_window) == F.date_sub("snapshot_date", 1)
    ) & (F.lag("channel_id").over(video_window) == F.col("channel_id"))
    group_keys = ["channel_id", "snapshot_date"]
    growing_videos = materialize(
        filter_fully_keyed(metrics)
        .where(F.col("daily_views") > 0)
        .select(
            *group_keys,
            "video_id",
            "video_title",
            "daily_views",
            F.when(has_previous_day, F.lag("daily_views").over(video_window)).alias(
                "views_day_before"
            ),
        )
    )
    top_videos = top_per_group(growing_videos, group_keys, daily_views_desc_order(), k)
    previous_sort_keys = drop_null_rows(top_videos, "views_day_before").select(
        "channel_id",
        F.date_sub("snapshot_date", 1).alias("snapshot_date"),
        "place",
        F.struct(-F.col("views_day_before"), "video_id")
        .cast("struct<views:bigint, id:string>")
        .alias("standing"),
    )
    sort_key = F.struct(
        (-F.col("daily_views")).alias("views"), F.col("video_id").alias("id")
    )
    previous_ranks = (
        growing_videos.join(previous_sort_keys, group_keys)
        .where(sort_key <= F.col("standing"))
        .groupBy(
            "channel_id", F.date_add("snapshot_date", 1).alias("snapshot_date"), "place"
        )
        .agg(F.count("*").cast("int").alias("previous_place"))
    )
    return top_videos.join(previous_ranks, [*group_keys, "place"], "left").select(
        *group_keys, "place", "video_id", "video_title", "daily_views", "previous_place"
    )


def trending_videos(metrics: DataFrame, k: int = TRENDING_SIZE) -> DataFrame:
    """Return the k videos with the largest increase in views in the latest seven days over the prior seven."""
    snapshots = filter_valid_snapshot_keys(metrics)
    is_recent = F.col("days_ago") < 7
    videos = (
        snapshots.withColumn(
            "days_ago", F.datediff(max_value_subquery(snapshots), "snapshot_date")
        )
        .where(F.col("days_ago") < 14)
        .groupBy("video_id")
        .agg(
            F.max_by("channel_id", "snapshot_date").alias("channel_id"),
            F.max_by("video_title", "snapshot_date").alias("video_title"),
            F.sum(F.when(is_recent, F.col("daily_views")).otherwise(0)).alias(
                "recent_views"
            ),
            F.sum(F.when(is_recent, 0).otherwise(F.col("daily_views"))).alias(
                "prior_views"
            ),
        )
        .withColumn("acceleration", F.col("recent_views") - F.col("prior_views"))
    )
    sort_order = [F.desc("acceleration"), F.asc("video_id")]
    trending = videos.where(F.col("acceleration") > 0).orderBy(*sort_order).limit(k)
    return trending.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"), *videos.columns
    )


def engagement_peer_rank(metrics: DataFrame) -> DataFrame:
    """Return each video's engagement percentile within its channel and within its view-count order of magnitude."""
    videos = materialize(
        filter_latest_date(filter_fully_keyed(metrics))
        .where(F.col("view_count") > 0)
        .select(
            "video_id",
            "channel_id",
            "engagement_rate_pct",
            F.length(F.col("view_count").cast("string")).alias("reach_band"),
        )
    )
    ranked = videos
    for group_column, percentile_column in _PEER_GROUPS.items():
        join_keys = [group_column, "engagement_rate_pct"]
        percentiles = compute_rank_counts(
            videos, [group_column], "engagement_rate_pct", _RATE_STEP
        ).select(
            *join_keys,
            F.try_divide("below", F.col("peers") - 1).alias(percentile_column),
        )
        ranked = join_lookup(ranked, percentiles, join_keys)
    return ranked.select(*videos.columns, *_PEER_GROUPS.values())

"""Channel reports built from the daily metrics.

The data can be heavily skewed: one channel may own a large share of all videos. Per-channel windows therefore
only run over dates or weeks, and any ordering of a channel's videos uses `viewledger.operators.ranking`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.functions.times import MICROS_PER_HOUR, epoch_micros, floor_div
from viewledger.models.metrics import age_days, filter_fully_keyed
from viewledger.operators.joins import join_lookup
from viewledger.operators.ranking import (
    exact_quantiles,
    most_frequent,
    running_totals,
    value_counts,
    with_rank,
)
from viewledger.operators.snapshots import (
    drop_null_rows,
    filter_latest_date,
    day_range_window,
)
from viewledger.schemas import GAINS
from viewledger.sources.roster import deduplicate_roster_channels
from viewledger.storage import materialize

GAIN_TOTALS = dict(zip(("views_gained", "likes_gained", "comments_gained"), GAINS))
# Inclusive upper bound of each age band, in days; anything older is 'archive'.
AGE_BANDS = {"new": 7, "recent": 30, "catalogue": 365}
LAUNCH_DAYS = 28


def channel_scorecard(metrics: DataFrame) -> DataFrame:
    """Rank channel ids by daily views on the latest date, with view-weighted engagement and no double counting."""
    channel_totals = materialize(
        filter_latest_date(filter_fully_keyed(metrics))
        .groupBy("channel_id", "channel_title")
        .agg(
            F.count("*").alias("videos"),
            F.sum("daily_views").alias("daily_views"),
            F.sum("view_count").alias("views"),
            F.sum(_as_decimal("like_count") + _as_decimal("comment_count")).alias(
                "responses"
            ),
        )
        .groupBy("channel_id")
        .agg(
            most_frequent("channel_title", "videos").alias("channel_title"),
            F.sum("videos").alias("active_videos"),
            F.sum("daily_views").alias("total_daily_views"),
            F.sum("views").alias("total_channel_views"),
            F.when(
                F.sum("views") > 0,
                F.sum("responses").cast("double") * 100 / F.sum("views"),
            ).alias("weighted_engagement_pct"),
        )
    )
    view_share = F.try_divide(
        "total_daily_views", channel_totals.agg(F.sum("total_daily_views")).scalar()
    )
    ranked = with_rank(channel_totals, [], "total_daily_views", "view_rank")
    return ranked.select(
        *channel_totals.columns, view_share.alias("view_share"), "view_rank"
    )


def channel_daily_trend(metrics: DataFrame) -> DataFrame:
    """Compute each channel's daily and trailing seven-day views, rank and week-over-week rank change."""
    trailing_7d = day_range_window("channel_id", "snapshot_date", -6, 0)
    daily_totals = materialize(
        filter_fully_keyed(metrics)
        .groupBy("channel_id", "snapshot_date")
        .agg(F.sum("daily_views").alias("total_daily_views"))
        .select(
            "*",
            F.sum("total_daily_views").over(trailing_7d).alias("views_7d"),
            F.count("*").over(trailing_7d).cast("int").alias("days_7d"),
        )
    )
    prev_week_rank = F.max("rank_7d").over(
        day_range_window("channel_id", "snapshot_date", -7, -7)
    )
    ranked = with_rank(daily_totals, ["snapshot_date"], "views_7d", "rank_7d")
    return ranked.withColumn("rank_gain", prev_week_rank - F.col("rank_7d"))


def weekly_channel_growth(metrics: DataFrame) -> DataFrame:
    """Compute each channel's weekly gains, closing views and week-over-week growth. Weeks start on Monday."""
    week_start = F.date_sub("snapshot_date", F.weekday("snapshot_date")).alias(
        "week_start"
    )
    weekly_totals = (
        filter_fully_keyed(metrics)
        .groupBy("video_id", "channel_id", week_start)
        .agg(
            *_sum_columns(GAIN_TOTALS),
            F.max_by("view_count", "snapshot_date").alias("closing_views"),
        )
        .groupBy("channel_id", "week_start")
        .agg(
            F.count("*").alias("active_videos"),
            *(F.sum(name).alias(name) for name in (*GAIN_TOTALS, "closing_views")),
        )
    )
    prev_week_views = F.max("views_gained").over(
        day_range_window("channel_id", "week_start", -7, -7)
    )
    return weekly_totals.withColumn(
        "growth_ratio", F.try_divide("views_gained", prev_week_views)
    )


def roster_topic_rollup(metrics: DataFrame, roster: DataFrame) -> DataFrame:
    """Roll up gains to the channel, roster topic and grand total levels."""
    video_totals = (
        filter_fully_keyed(metrics)
        .groupBy("video_id", "channel_id")
        .agg(*_sum_columns(GAIN_TOTALS))
    )
    channel_topics = deduplicate_roster_channels(roster).select("channel_id", "topic")
    grain = (
        F.when(F.grouping("topic") == 1, "total")
        .when(F.grouping("channel_id") == 1, "topic")
        .otherwise("channel")
    )
    return (
        join_lookup(video_totals, channel_topics, ["channel_id"])
        .fillna("unassigned", ["topic"])
        .withColumn("counted_channel", F.col("channel_id"))
        .rollup("topic", "channel_id")
        .agg(
            grain.alias("grain"),
            F.count_distinct("counted_channel").alias("channels"),
            F.count_distinct("video_id").alias("videos"),
            *(F.sum(name).alias(name) for name in GAIN_TOTALS),
        )
        .select("grain", "topic", "channel_id", "channels", "videos", *GAIN_TOTALS)
    )


def view_concentration(metrics: DataFrame) -> DataFrame:
    """Measure how concentrated each channel's views are in its top videos on the latest date.

    The Gini index sums differences over all pairs of videos. Running totals avoid a self-join: in ascending
    order, each video contributes its views times the number of preceding videos, minus their total views.
    """
    viewed_videos = filter_latest_date(filter_fully_keyed(metrics)).where(
        F.col("view_count") > 0
    )
    counts = value_counts(viewed_videos, ["channel_id"], "view_count")
    counts = counts.withColumn("views", F.col("rows") * F.col("view_count"))
    cumulative = running_totals(
        counts, ["channel_id"], ["view_count"], ["rows", "views"]
    )

    pairwise_diff = _as_decimal("rows") * (
        _as_decimal("view_count") * F.col("rows_before") - F.col("views_before")
    )
    views_above = _as_decimal("views_total") - F.col("views_before") - F.col("views")
    # Scale views by 5 so that the 80% threshold is an integer.
    shortfall = _as_decimal("views_total") * 4 - views_above * 5
    per_video = _as_decimal("view_count") * 5
    videos_needed = F.when(
        shortfall > 0,
        F.least("rows", F.call_function("div", shortfall + per_video - 1, per_video)),
    )
    return cumulative.groupBy("channel_id").agg(
        F.sum("rows").alias("videos"),
        F.sum("views").alias("total_views"),
        (F.max("view_count") / F.sum("views")).alias("top_video_share"),
        F.sum(videos_needed).alias("videos_for_80_pct"),
        (F.sum(pairwise_diff).cast("double") / F.sum("rows") / F.sum("views")).alias(
            "gini"
        ),
    )


def back_catalogue_share(metrics: DataFrame) -> DataFrame:
    """Break down each channel's monthly views by video age on the snapshot date."""
    age_band = F.when(F.col("published_at").isNull(), "unknown")
    for name, max_age in AGE_BANDS.items():
        age_band = age_band.when(age_days() <= max_age, name)
    band_totals = (
        filter_fully_keyed(metrics)
        .groupBy(
            "channel_id",
            F.trunc("snapshot_date", "month").alias("month_start"),
            age_band.otherwise("archive").alias("age_band"),
        )
        .agg(
            F.count_distinct("video_id").alias("videos"),
            F.sum("daily_views").alias("views_gained"),
        )
    )
    monthly_views = F.sum("views_gained").over(
        Window.partitionBy("channel_id", "month_start")
    )
    return band_totals.withColumn(
        "view_share", F.try_divide("views_gained", monthly_views)
    )


def publishing_cadence(videos: DataFrame) -> DataFrame:
    """Compute each channel's upload intervals and most common weekday and hour from the video dimension."""
    upload_counts = materialize(
        value_counts(
            drop_null_rows(videos, "video_id", "channel_id", "published_at"),
            ["channel_id"],
            "published_at",
        )
    )
    gap_quantiles = exact_quantiles(
        _upload_gaps(upload_counts),
        ["channel_id"],
        "gap",
        {"median": 0.5, "longest": 1.0},
    )
    upload_stats = upload_counts.groupBy("channel_id").agg(
        F.sum("rows").alias("uploads"),
        _busiest_slot(F.weekday("published_at") + 1, range(1, 8)).alias(
            "usual_weekday"
        ),
        _busiest_slot(F.hour("published_at"), range(24)).alias("usual_hour"),
    )
    return upload_stats.join(gap_quantiles, "channel_id", "left").select(
        "channel_id",
        "uploads",
        (F.col("median") / MICROS_PER_HOUR).alias("median_gap_hours"),
        (F.col("longest") / MICROS_PER_HOUR).alias("longest_gap_hours"),
        "usual_weekday",
        "usual_hour",
    )


def launch_curve(metrics: DataFrame) -> DataFrame:
    """Compute view count quartiles per channel and video age in days, for the first four weeks."""
    keys = ["channel_id", "age_days"]
    launch_metrics = materialize(
        filter_fully_keyed(metrics)
        .select("channel_id", age_days().alias("age_days"), "video_id", "view_count")
        .where(F.col("age_days").between(0, LAUNCH_DAYS) & (F.col("view_count") > 0))
    )
    quartiles = {"p25_views": 0.25, "median_views": 0.5, "p75_views": 0.75}
    view_quartiles = exact_quantiles(
        value_counts(launch_metrics, keys, "view_count"), keys, "view_count", quartiles
    )
    return (
        launch_metrics.groupBy(*keys)
        .agg(F.count_distinct("video_id").alias("videos"))
        .join(view_quartiles, keys)
    )


def _upload_gaps(upload_counts: DataFrame) -> DataFrame:
    """Return per-channel value counts of the gaps between consecutive uploads, in microseconds.

    Gaps are computed within hourly buckets and then between buckets, so no task sorts all of a channel's uploads.
    """
    published_micros = epoch_micros(F.col("published_at"))
    uploads = upload_counts.withColumns(
        {
            "moment": published_micros,
            "hour": floor_div(published_micros, MICROS_PER_HOUR),
        }
    )
    buckets = uploads.groupBy("channel_id", "hour").agg(
        F.min("moment").alias("first"), F.max("moment").alias("last")
    )
    within_hour = F.col("moment") - F.lag("moment").over(
        Window.partitionBy("channel_id", "hour").orderBy("moment")
    )
    between_hours = F.col("first") - F.lag("last").over(
        Window.partitionBy("channel_id").orderBy("hour")
    )
    gaps = (
        uploads.select("channel_id", within_hour.alias("gap"), F.lit(1).alias("rows"))
        .union(buckets.select("channel_id", between_hours, F.lit(1)))
        .union(
            uploads.where(F.col("rows") > 1).select(
                "channel_id", F.lit(0), F.col("rows") - 1
            )
        )
    )
    return (
        drop_null_rows(gaps, "gap")
        .groupBy("channel_id", "gap")
        .agg(F.sum("rows").alias("rows"))
    )


def _busiest_slot(slot: Column, slots: range) -> Column:
    """Return the most frequent time slot, choosing the earliest on ties."""
    slot_counts = F.array(
        *(F.sum(F.when(slot == value, F.col("rows")).otherwise(0)) for value in slots)
    )
    return (
        F.array_position(slot_counts, F.array_max(slot_counts)) + slots.start - 1
    ).cast("int")


def _sum_columns(source_by_alias: dict[str, str]) -> list[Column]:
    return [F.sum(source).alias(alias) for alias, source in source_by_alias.items()]


def _as_decimal(name: str) -> Column:
    """Cast a count column to decimal to avoid overflow in products and sums."""
    return F.col(name).cast("decimal(19,0)")

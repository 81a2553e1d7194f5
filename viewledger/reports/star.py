"""Reports that join the fact table to its dimensions.

The channel dimension has a row for every title a channel has had. `top_videos_by_velocity` and
`channel_engagement` join it on id alone, so a renamed channel appears under each of its titles.
`build_star_export` and the channel scorecard avoid this fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger import schemas
from viewledger.functions.measures import rounded_quotient
from viewledger.operators.joins import join_lookup
from viewledger.operators.ranking import top_per_group
from viewledger.operators.snapshots import drop_null_rows, filter_latest_date


def with_video(fact: DataFrame, videos: DataFrame) -> DataFrame:
    """Add each video's current title and publication time, dropping rows with a null or unmatched id."""
    joined = fact.join(
        videos.select("video_id", "video_title", "published_at"), "video_id"
    )
    return joined.select(*fact.columns, "video_title", "published_at")


def with_channel_titles(df: DataFrame, channels: DataFrame) -> DataFrame:
    """Join each row to every title of its channel, dropping rows with a null or unmatched id."""
    joined = join_lookup(
        df, channels.select("channel_id", "channel_title"), ["channel_id"], "inner"
    )
    return joined.select(*df.columns, "channel_title")


def top_videos_by_velocity(
    fact: DataFrame, videos: DataFrame, channels: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top k (video, channel title) pairs by views gained on the latest date."""
    title_order = F.asc_nulls_last("channel_title")
    # Limit join fan-out: only a channel's first k titles can appear in the top k results.
    titles = top_per_group(channels, ["channel_id"], [title_order], k)
    return (
        with_channel_titles(with_video(filter_latest_date(fact), videos), titles)
        .orderBy(F.desc("daily_views"), "video_id", title_order)
        .limit(k)
        .select(
            "video_title",
            "channel_title",
            "daily_views",
            "cumulative_views",
            "engagement_rate_pct",
        )
    )


def channel_engagement(fact: DataFrame, channels: DataFrame) -> DataFrame:
    """Compute active videos, daily views, mean engagement and total views per channel title on the latest date.

    Rows are pre-aggregated by channel before the join. A video has one row per date, so the counts are additive.
    """
    scaled_rate = (F.col("engagement_rate_pct").cast("decimal(28,4)") * 10_000).cast(
        "decimal(26,0)"
    )
    channel_totals = (
        filter_latest_date(fact)
        .groupBy("channel_id")
        .agg(
            F.count("video_id").alias("videos"),
            F.sum("daily_views").alias("daily_views"),
            F.sum("cumulative_views").alias("views"),
            F.sum(scaled_rate).alias("rate_steps"),
            F.count("engagement_rate_pct").alias("rates"),
        )
    )
    mean_rate = rounded_quotient(
        F.sum("rate_steps"), F.sum("rates").cast("decimal(19,0)") * 10_000, 3
    )
    return (
        with_channel_titles(channel_totals, channels)
        .groupBy("channel_title")
        .agg(
            F.sum("videos").alias("active_videos"),
            F.sum("daily_views").alias("total_daily_views"),
            mean_rate.alias("avg_engagement_rate_pct"),
            F.sum("views").alias("total_channel_views"),
        )
        .orderBy(F.desc("total_daily_views"), F.asc_nulls_last("channel_title"))
    )


def current_channel_titles(channels: DataFrame) -> DataFrame:
    """Return each channel's most recently seen title, breaking ties by ascending title."""
    order_by = [F.desc_nulls_last("last_telemetry_date"), "channel_title"]
    current = top_per_group(
        drop_null_rows(channels, "channel_title"), ["channel_id"], order_by, 1
    )
    return current.select("channel_id", "channel_title")


def build_star_export(
    fact: DataFrame, videos: DataFrame, channels: DataFrame
) -> DataFrame:
    """Return each fact row with non-null keys exactly once, with its current video and channel titles."""
    enriched = with_video(drop_null_rows(fact, "channel_id", "snapshot_date"), videos)
    return join_lookup(
        enriched, current_channel_titles(channels), ["channel_id"]
    ).select(*schemas.FACT, "video_title", "published_at", "channel_title")

"""Entry points for reports on a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from viewledger.dataset import Dataset
from viewledger.models.metrics import daily_metrics
from viewledger.reports import (
    channels,
    identity,
    series,
    sketches,
    star,
    subjects,
    videos,
)
from viewledger.warehouse import Warehouse


def fact_video_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the fact table with each video's current title and publication time."""
    dataset = Dataset(spark, data_dir)
    return star.with_video(dataset.fact, dataset.dim_videos)


def fact_channel_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact row to every current and historical title of its channel."""
    dataset = Dataset(spark, data_dir)
    return star.with_channel_titles(dataset.fact, dataset.dim_channels)


def top_videos_by_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five videos by views gained on the latest date."""
    dataset = Dataset(spark, data_dir)
    return star.top_videos_by_velocity(
        dataset.fact, dataset.dim_videos, dataset.dim_channels
    )


def channel_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active videos, daily views, mean engagement and total views per channel title on the latest date."""
    dataset = Dataset(spark, data_dir)
    return star.channel_engagement(dataset.fact, dataset.dim_channels)


def channel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by daily views on the latest date, with one row per channel id."""
    return channels.channel_scorecard(Dataset(spark, data_dir).metrics)


def channel_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's daily and trailing seven-day views, rank and rank change."""
    return channels.channel_daily_trend(Dataset(spark, data_dir).metrics)


def weekly_channel_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gains, closing views and growth per channel and week."""
    return channels.weekly_channel_growth(Dataset(spark, data_dir).metrics)


def roster_topic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up gains to the channel, roster topic and grand total levels."""
    dataset = Dataset(spark, data_dir)
    return channels.roster_topic_rollup(dataset.metrics, dataset.roster)


def channel_view_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each channel's views are in its top videos."""
    return channels.view_concentration(Dataset(spark, data_dir).metrics)


def back_catalogue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each channel's monthly views by video age."""
    return channels.back_catalogue_share(Dataset(spark, data_dir).metrics)


def publishing_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and when each channel publishes."""
    return channels.publishing_cadence(Dataset(spark, data_dir).dim_videos)


def launch_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute view count quartiles per channel and video age in days, for the first four weeks."""
    return channels.launch_curve(Dataset(spark, data_dir).metrics)


def channel_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group channels that are connected by shared titles."""
    return identity.identity_groups(Dataset(spark, data_dir).dim_channels)


def top_videos_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's top videos per day, with their previous-day ranks."""
    return videos.top_videos_per_channel(Dataset(spark, data_dir).metrics)


def trending_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 videos with the largest increase in weekly views."""
    return videos.trending_videos(Dataset(spark, data_dir).metrics)


def engagement_peer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's engagement percentile within its channel and among videos with similar view counts."""
    return videos.engagement_peer_rank(Dataset(spark, data_dir).metrics)


def gap_filled_daily_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled time series of daily views for each video."""
    return series.gap_filled_daily_views(Dataset(spark, data_dir).metrics)


def smoothed_view_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth each video's views per day with a seven-day half-life."""
    return series.smoothed_view_velocity(Dataset(spark, data_dir).metrics)


def view_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a video's daily views far exceed its baseline."""
    return series.view_spikes(Dataset(spark, data_dir).metrics)


def retitle_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a video's daily views before and after each title change."""
    return series.retitle_impact(Dataset(spark, data_dir).metrics)


def view_decay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power-law decay to each video's early daily views."""
    return series.view_decay_fit(Dataset(spark, data_dir).metrics)


def topic_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily views by topic category."""
    return subjects.category_performance(daily_metrics(Dataset(spark, data_dir).staged))


def similar_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each channel's five nearest neighbours by topic similarity."""
    return subjects.similar_channels(Dataset(spark, data_dir).staged)


def title_term_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total daily views and median view count per video title term."""
    return subjects.title_term_performance(Dataset(spark, data_dir).metrics)


def approx_active_videos(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store daily sketches under `root` and estimate the distinct videos that gained views in each trailing week."""
    daily = sketches.daily_activity_sketches(Dataset(spark, data_dir).metrics)
    return sketches.weekly_active_videos(
        Warehouse(spark, root).store("activity_sketches", daily, ["snapshot_date"])
    )


def approx_daily_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the views gained per video, by day and overall."""
    return sketches.daily_view_quantiles(Dataset(spark, data_dir).metrics)


def approx_heavy_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter channels by estimated row count in the raw table."""
    return sketches.heavy_channels(Dataset(spark, data_dir).raw)

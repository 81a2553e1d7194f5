"""Run the streaming jobs by replaying a directory of exported tables.

Rows arrive out of order across several deliveries, and the job is restarted between them. Each function
runs its job in a new warehouse and returns the output table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from viewledger.dataset import Dataset
from viewledger.storage import create_temp_folder
from viewledger.streaming import ingest, milestones, models, monitors
from viewledger.streaming.runner import assign_delivery, replay
from viewledger.warehouse import Warehouse


def stream_staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging table, built incrementally from the stream of raw rows."""
    warehouse = Warehouse(spark)
    replay([Dataset(spark, data_dir).raw], partial(models.start_staging, warehouse))
    return warehouse.staging.read()


def stream_fact_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table, built incrementally from the stream of raw rows."""
    warehouse = Warehouse(spark)
    replay([Dataset(spark, data_dir).raw], partial(models.start_fact, warehouse))
    return warehouse.facts()


def stream_daily_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's five fastest-growing videos, with late corrections applied."""
    warehouse = Warehouse(spark)
    replay([Dataset(spark, data_dir).raw], partial(models.start_leaderboard, warehouse))
    return models.leaderboard_table(warehouse).read()


def stream_view_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each video was first observed to reach each power of ten, starting at 1,000 views."""
    warehouse = Warehouse(spark)
    start_query = partial(milestones.start_milestones, warehouse)
    replay(
        [Dataset(spark, data_dir).raw],
        start_query,
        batch_bytes=milestones.get_max_batch_bytes(spark),
    )
    return milestones.milestones(warehouse)


def stream_channel_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's freshness relative to the latest load overall."""
    warehouse = Warehouse(spark)
    replay(
        [Dataset(spark, data_dir).raw],
        partial(monitors.start_channel_freshness, warehouse),
    )
    return monitors.channel_freshness(warehouse)


def stream_api_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure, throttling and timeout metrics per endpoint over sliding windows."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark)
    call_dfs = [dataset.channel_calls, dataset.playlist_calls, dataset.video_calls]
    replay(call_dfs, partial(monitors.start_api_error_rates, warehouse))
    return monitors.api_error_rates(warehouse)


def stream_unhydrated_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos whose details were not fetched within 30 minutes of being listed."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark)
    replay(
        [dataset.playlist_calls, dataset.video_calls],
        partial(monitors.start_hydration_watch, warehouse),
    )
    return monitors.get_unhydrated_videos(warehouse)

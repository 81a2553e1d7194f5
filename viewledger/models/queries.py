"""Queries for each model layer and intermediate step, run against a directory of exported tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger import schemas
from viewledger.dataset import Dataset
from viewledger.defaults import FIRST_RUN_AT
from viewledger.models import history, marts, merge_replay, staging
from viewledger.models.metrics import daily_metrics
from viewledger.operators import merge, snapshots
from viewledger.schemas import COUNTERS, GAINS, SNAPSHOT_KEY
from viewledger.warehouse import Warehouse


def staging_typed_projection(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse raw rows into typed columns. Malformed rows are skipped (see `staging_rejects`), or raise if `strict`."""
    return staging.parse_raw_rows(Dataset(spark, data_dir).raw, strict)


def staging_rejects(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write malformed raw rows to the quarantine table under `root`, and read it back."""
    quarantine = Warehouse(spark, root).rejects
    quarantine.replace(
        staging.get_rejected_rows(Dataset(spark, data_dir).raw).withColumn(
            "batch", F.lit("initial")
        )
    )
    return quarantine.read().drop("batch")


def latest_ingest_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently ingested row for each video and day."""
    return Dataset(spark, data_dir).staged


def previous_snapshot_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's counters along with those of the video's previous snapshot."""
    previous_cols = [f"previous_{name}" for name in ("snapshot_date", *COUNTERS)]
    return Dataset(spark, data_dir).metrics.select(
        *SNAPSHOT_KEY, *COUNTERS, *previous_cols
    )


def clamped_daily_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's counter deltas, with negative values clamped to zero."""
    return Dataset(spark, data_dir).metrics.select(*SNAPSHOT_KEY, *GAINS)


def engagement_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's counters and engagement rate."""
    return Dataset(spark, data_dir).metrics.select(
        *SNAPSHOT_KEY, *COUNTERS, "engagement_rate_pct"
    )


def daily_video_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counters, gains and engagement rate for each video and day."""
    return Dataset(spark, data_dir).metrics.select(*schemas.DAILY_METRICS)


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's surrogate key for each video and day."""
    return Dataset(spark, data_dir).fact.select("performance_pk", *SNAPSHOT_KEY)


def fact_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows without writing them."""
    return Dataset(spark, data_dir).fact


def latest_snapshot_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows for the latest snapshot date."""
    return snapshots.filter_latest_date(Dataset(spark, data_dir).fact)


def _facts_as_of_and_current(
    spark: SparkSession, data_dir: str, moment: datetime
) -> list[DataFrame]:
    versions = staging.snapshots_as_of_and_current(
        Dataset(spark, data_dir).observations, moment
    )
    return [marts.build_fact(daily_metrics(staged)) for staged in versions]


def lookback_filter(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Return the fact rows in the merge lookback window of a target table built at `first_run_at`."""
    target, fact = _facts_as_of_and_current(spark, data_dir, first_run_at)
    return merge.filter_lookback_window(fact, target)


def merge_upsert(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Upsert the `lookback_filter` rows into the fact table as of `first_run_at`, without writing either."""
    target, fact = _facts_as_of_and_current(spark, data_dir, first_run_at)
    return merge.merge_rows(
        target, merge.filter_lookback_window(fact, target), SNAPSHOT_KEY
    )


def dim_videos(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the video dimension under `root`, and read it back."""
    table = Warehouse(spark, root).dim_videos
    table.replace(Dataset(spark, data_dir).dim_videos)
    return table.read()


def dim_channels(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the channel dimension under `root`, and read it back."""
    table = Warehouse(spark, root).dim_channels
    table.replace(Dataset(spark, data_dir).dim_channels)
    return table.read()


def video_title_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each video's title and channel history under `root`, and read it back."""
    periods = history.video_title_history(Dataset(spark, data_dir).metrics)
    return Warehouse(spark, root).store("video_title_history", periods)


def channel_title_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each channel's title history under `root`, and read it back."""
    periods = history.channel_title_history(Dataset(spark, data_dir).metrics)
    return Warehouse(spark, root).store("channel_title_history", periods)


def daily_merge_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table that daily merges would produce, with each row's insert and last change dates."""
    return merge_replay.replay_daily_merges(Dataset(spark, data_dir).observations)

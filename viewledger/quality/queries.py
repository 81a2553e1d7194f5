"""Entry points for data quality checks and audits on a directory of exported tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from viewledger.dataset import Dataset
from viewledger.defaults import (
    CHECKED_ON,
    FIRST_RUN_AT,
    MONITORING_START,
    MONITORING_END,
)
from viewledger.models import marts, staging
from viewledger.models.metrics import daily_metrics
from viewledger.quality import checks, coverage, freshness, loads


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate fact keys, and duplicate channel ids that cause join fan-out in reports."""
    dataset = Dataset(spark, data_dir)
    return checks.find_duplicate_values(dataset.fact, "performance_pk").unionByName(
        checks.find_duplicate_values(dataset.dim_channels, "channel_id")
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows with a null in a required key."""
    return checks.find_null_values(Dataset(spark, data_dir).fact)


def check_relationships(
    spark: SparkSession, data_dir: str, dimensions_from: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Find fact rows whose video or channel is missing from the dimensions as of `dimensions_from`."""
    stale, current = staging.snapshots_as_of_and_current(
        Dataset(spark, data_dir).observations, dimensions_from
    )
    fact_keys = marts.build_fact(daily_metrics(current)).select(*checks.REQUIRED_KEYS)
    return checks.find_orphan_rows(
        fact_keys, "video_id", marts.build_video_dimension(stale)
    ).unionByName(
        checks.find_orphan_rows(
            fact_keys, "channel_id", marts.build_channel_dimension(stale)
        )
    )


def check_non_negative_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows with negative views."""
    return checks.find_negative_views(Dataset(spark, data_dir).fact)


def check_not_future(
    spark: SparkSession, data_dir: str, today: date = CHECKED_ON
) -> DataFrame:
    """Find fact rows dated after `today`."""
    return checks.find_future_snapshots(Dataset(spark, data_dir).fact, today)


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    first: datetime = MONITORING_START,
    last: datetime = MONITORING_END,
) -> DataFrame:
    """Report the age and freshness status of the latest load at each hour."""
    return freshness.hourly_freshness(Dataset(spark, data_dir).raw, first, last)


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and rows in each load."""
    return loads.load_summary(Dataset(spark, data_dir).raw)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payload fields and JSON types observed on each date."""
    return loads.schema_drift(Dataset(spark, data_dir).raw)


def restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots with conflicting duplicates, and the source file of the retained record."""
    return loads.restatements(Dataset(spark, data_dir).observations)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshots by how many days late their final counters arrived."""
    return loads.late_arrivals(Dataset(spark, data_dir).observations)


def channel_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observed and missing videos per channel and day."""
    return coverage.channel_day_coverage(Dataset(spark, data_dir).metrics)


def delta_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each video's summed deltas with its cumulative counter."""
    return coverage.delta_reconciliation(Dataset(spark, data_dir).metrics)


def roster_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the channels in the roster with those in the loaded data."""
    dataset = Dataset(spark, data_dir)
    return coverage.roster_coverage(dataset.metrics, dataset.roster)

"""Daily metrics: convert cumulative counters to gains (non-negative deltas) since the previous snapshot."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.measures import engagement_rate_pct
from viewledger.operators.snapshots import (
    drop_null_rows,
    history_window,
    with_gains,
    with_previous,
)
from viewledger.schemas import COUNTERS, GAINS


def daily_metrics(staged: DataFrame) -> DataFrame:
    """Add daily gains and the engagement rate to every staged snapshot.

    Gains are relative to the video's previous snapshot, regardless of its age: date gaps are not filled, and when
    a counter decreases, the lower value becomes the baseline. The rate is computed from the cumulative counters.

    The output retains the staging columns, `previous_snapshot_date` and the `previous_` counters. Column pruning
    removes them unless they are selected downstream.
    """
    lagged = with_previous(
        staged, "video_id", "snapshot_date", ["snapshot_date", *COUNTERS]
    )
    return with_engagement_rate(with_gains(lagged, dict(zip(GAINS, COUNTERS))))


def with_engagement_rate(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("engagement_rate_pct", _engagement_rate())


@cache
def _engagement_rate() -> Column:
    return engagement_rate_pct(*map(F.col, COUNTERS))


def filter_valid_snapshot_keys(metrics: DataFrame) -> DataFrame:
    """Keep snapshots with non-null `video_id` and `snapshot_date`."""
    return drop_null_rows(metrics, "video_id", "snapshot_date")


def filter_fully_keyed(metrics: DataFrame) -> DataFrame:
    """Keep snapshots with non-null `video_id`, `snapshot_date` and `channel_id`."""
    return drop_null_rows(metrics, "video_id", "snapshot_date", "channel_id")


def gap_days() -> Column:
    """Return the days since the video's previous snapshot, or null for its first snapshot."""
    return F.datediff("snapshot_date", "previous_snapshot_date")


def age_days() -> Column:
    """Return the days since the video was published."""
    return F.datediff("snapshot_date", F.col("published_at").cast("date"))


def is_trusted() -> Column:
    """Check that a snapshot's view count is positive (not hidden) and was extracted that day (not backfilled)."""
    return (F.col("view_count") > 0) & (
        F.to_date("extracted_at") == F.col("snapshot_date")
    )


def with_one_day_gain(metrics: DataFrame) -> DataFrame:
    """Keep snapshots with valid keys and add `gain`: the daily views if they cover exactly one day, else null.

    This requires trusted snapshots on consecutive days. Otherwise a date gap, a hidden counter or a backfill
    would look like a spike in views.
    """
    is_previous_trusted = F.lag(is_trusted()).over(
        history_window("video_id", "snapshot_date")
    )
    return filter_valid_snapshot_keys(metrics).withColumn(
        "gain",
        F.when(
            is_trusted() & is_previous_trusted & (gap_days() == 1), F.col("daily_views")
        ),
    )


def filter_one_day_gains(metrics: DataFrame) -> DataFrame:
    """Add the one-day `gain` and keep the snapshots where it is not null."""
    return drop_null_rows(with_one_day_gain(metrics), "gain")

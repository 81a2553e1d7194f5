"""Incrementally update the staging, fact and daily leaderboard tables from a stream of raw rows.

Each job includes the previous one, so run only one per warehouse. The tables themselves hold the state.
Updates are recomputed from the micro-batch's keys and the staging table, never applied as deltas, so a
partially failed batch is safe to retry. Each batch writes only the affected rows, as revisions.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewledger.models.marts import build_fact
from viewledger.models.metrics import daily_metrics, filter_valid_snapshot_keys
from viewledger.operators.merge import null_safe_isin, collect_partition_values
from viewledger.operators.ranking import top_per_group
from viewledger.operators.snapshots import history_window
from viewledger.plans.model import stamped
from viewledger.plans.stage import (
    ParsedBatch,
    compact_history,
    history_from,
    stage_batch,
)
from viewledger.reports.videos import CHART_SIZE, daily_views_desc_order
from viewledger.schemas import SNAPSHOT_KEY
from viewledger.storage import Table, materialize
from viewledger.streaming.runner import start_stream
from viewledger.warehouse import Warehouse

LEADERBOARD_COLUMNS = {
    "snapshot_date": "date",
    "place": "int",
    "video_id": "string",
    "channel_id": "string",
    "video_title": "string",
    "daily_views": "bigint",
}

# Broadcast the video IDs of batches up to this size to avoid shuffling the history of unaffected videos.
_SMALL_BATCH_ROWS = 200_000


def leaderboard_table(warehouse: Warehouse) -> Table:
    return warehouse.table("daily_leaderboard", LEADERBOARD_COLUMNS, ["snapshot_date"])


def start_staging(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert into staging, keeping the latest load regardless of arrival order. Malformed rows are quarantined."""
    return start_stream(
        warehouse,
        "staging",
        raw,
        lambda batch, batch_id: _stage_micro_batch(warehouse, batch, batch_id),
        every,
    )


def start_fact(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the fact table to match a full refresh, with no lookback limit."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _recompute_fact_snapshots(
            warehouse, _stage_micro_batch(warehouse, batch, batch_id)
        )

    return start_stream(warehouse, "fact", raw, write_batch, every)


def start_leaderboard(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the daily leaderboard of fastest-growing videos, updating it when corrections arrive."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _refresh_leaderboard(
            warehouse,
            _recompute_fact_snapshots(
                warehouse, _stage_micro_batch(warehouse, batch, batch_id)
            ),
        )

    return start_stream(warehouse, "leaderboard", raw, write_batch, every)


def _stage_micro_batch(
    warehouse: Warehouse, raw: DataFrame, batch_id: int
) -> ParsedBatch:
    return stage_batch(warehouse, raw, f"stream-{batch_id}")


def _recompute_fact_snapshots(warehouse: Warehouse, batch: ParsedBatch) -> list:
    """Recompute the fact rows for each snapshot in the batch and its successor. Return the updated dates."""
    start_date = min(filter(None, batch.dates), default=date.min)
    compact_history(warehouse, start_date)
    history = history_from(warehouse, start_date)
    if batch.typed.count() <= _SMALL_BATCH_ROWS:
        video_ids_df = F.broadcast(batch.typed.select(F.col("video_id").alias("video")))
        history = history.join(
            video_ids_df, F.col("video_id").eqNullSafe(F.col("video")), "left_semi"
        )
    flagged_df = _flag_arrived_snapshots(history, batch.typed)
    previous_in_batch = F.lag("arrived", default=False).over(
        history_window("video_id", "snapshot_date")
    )
    affected_df = (
        daily_metrics(flagged_df)
        .withColumn("affected", F.col("arrived") | previous_in_batch)
        .where("affected")
    )
    if warehouse.fact.is_due():
        warehouse.fact.fold()
    return collect_partition_values(
        warehouse.fact.revise(stamped(build_fact(affected_df))), "snapshot_date"
    )


def _flag_arrived_snapshots(history: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Flag incoming snapshots as `arrived`, sharing the shuffle by video that the daily metrics require."""
    markers_df = incoming_df.select(*SNAPSHOT_KEY, F.lit(True).alias("is_mark"))
    combined_df = history.withColumn("is_mark", F.lit(False)).unionByName(
        markers_df, allowMissingColumns=True
    )
    markers_last_window = Window.partitionBy("video_id").orderBy(
        F.asc_nulls_last("snapshot_date"), "is_mark"
    )
    in_batch = F.lead("is_mark", default=False).over(markers_last_window)
    return (
        combined_df.withColumn("arrived", in_batch)
        .where(~F.col("is_mark"))
        .drop("is_mark")
    )


def _refresh_leaderboard(warehouse: Warehouse, dates: list) -> None:
    date_filter = null_safe_isin("snapshot_date", dates)
    facts_df = filter_valid_snapshot_keys(
        warehouse.fact.read_columns("channel_id", "daily_views").where(date_filter)
    )
    # The leaderboard has only five rows per date, so it is small enough to broadcast.
    leaderboard_df = materialize(
        top_per_group(facts_df, ["snapshot_date"], daily_views_desc_order(), CHART_SIZE)
    )
    titles_df = (
        warehouse.staging.lookup(leaderboard_df)
        .where(date_filter)
        .select(*SNAPSHOT_KEY, "video_title")
    )
    leaderboard_table(warehouse).replace_partitions(
        titles_df.join(F.broadcast(leaderboard_df), list(SNAPSHOT_KEY))
    )

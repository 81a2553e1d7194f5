"""Incremental refresh of the staging table, so cost scales with new data rather than total history.

JSON parsing is the most expensive step, so each payload is parsed once, by the first run that reads it. The marts
also need old snapshots, but only each video's latest ones, so past months are compacted to month-end snapshots.
"""

import json
from collections.abc import Collection
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger import schemas
from viewledger.concurrency import run_concurrently
from viewledger.functions.times import to_micros
from viewledger.models import staging
from viewledger.models.metrics import filter_fully_keyed, daily_metrics
from viewledger.operators.merge import null_safe_isin, collect_partition_values
from viewledger.operators.snapshots import aggregate_by_key, ordering_struct
from viewledger.storage import SLICE_COLUMN, materialize, scratch_scope
from viewledger.warehouse import Extent, Warehouse

_CHECKPOINT_FILE = "stg_videos.mark.json"


@dataclass(frozen=True)
class ParsedBatch:
    """A parsed batch of raw rows: the deduplicated snapshots (`typed`), their `dates`, and the `rejects`."""

    typed: DataFrame
    rejects: DataFrame

    @cached_property
    def dates(self) -> list[date | None]:
        return collect_partition_values(self.typed, "snapshot_date")


def refresh_staging(
    warehouse: Warehouse,
    full_refresh: bool = False,
    before: datetime = datetime.max,
    keep_parsed: bool = False,
) -> DataFrame | None:
    """Stage new loads, optionally only those earlier than `before`, and quarantine malformed rows.

    With `keep_parsed`, a rebuild returns its temporary copy of all snapshots, valid until the caller's `scratch_scope`
    exits. Unlike the table, the copy is clustered by video, so rows pre-aggregate and compress before a shuffle.
    """
    compact_staging(warehouse)
    current_extent = None if full_refresh else staged_extent(warehouse)
    target_extent = warehouse.extent(before) | (current_extent or Extent())
    if target_extent == current_extent:
        return None
    parsed = None
    with nullcontext() if keep_parsed else scratch_scope(warehouse.spark):
        raw_df = warehouse.raw_between(current_extent or Extent(), target_extent)
        if current_extent is None:
            parsed = _rebuild_staging(warehouse, raw_df).typed.select(*schemas.SNAPSHOT)
        else:
            _merge(
                warehouse,
                raw_df,
                f"after-{len(current_extent.loads)}-loads-{to_micros(current_extent.through)}",
            )
    _write_checkpoint(warehouse, target_extent)
    return parsed if keep_parsed else None


def stage_batch(
    warehouse: Warehouse, raw_df: DataFrame, batch_name: str
) -> ParsedBatch:
    """Add a streaming micro-batch to staging as a revision. Replaying a batch with the same name is idempotent."""
    if warehouse.staging.is_due():
        compact_staging(warehouse)
    batch = _parse_batch(warehouse, raw_df, batch_name)
    run_concurrently(
        warehouse.spark,
        partial(warehouse.staging.revise, batch.typed),
        partial(warehouse.rejects.replace_partitions, batch.rejects),
    )
    return batch


def compact_staging(warehouse: Warehouse) -> None:
    """Merge pending revisions into the compacted months they affect, then into their date partitions."""
    _compact_months(
        warehouse,
        _distinct_months(warehouse.staging.revised_dates())
        & set(warehouse.month_ends.dates()),
    )
    warehouse.staging.fold()


def _merge(warehouse: Warehouse, raw_df: DataFrame, batch_name: str) -> None:
    """Merge raw rows into staging, rewriting only affected dates. Idempotent for the same batch and name."""
    batch = _parse_batch(warehouse, raw_df, batch_name)
    combined_df = (
        warehouse.staging.read()
        .where(null_safe_isin("snapshot_date", batch.dates))
        .unionByName(batch.typed)
    )
    # Each side already has one row per snapshot, so there is nothing to deduplicate before the shuffle.
    deduplicated_df = staging.deduplicate_snapshots(
        warehouse.staging.slice(combined_df, schemas.SNAPSHOT_KEY), SLICE_COLUMN
    )
    run_concurrently(
        warehouse.spark,
        partial(warehouse.staging.replace_partitions, deduplicated_df, dealt=True),
        partial(warehouse.rejects.replace_partitions, batch.rejects),
    )
    _compact_months(
        warehouse, _distinct_months(batch.dates) & set(warehouse.month_ends.dates())
    )


def staged_extent(warehouse: Warehouse) -> Extent | None:
    """Return the extent of the raw table that is already staged, or None if staging needs a full rebuild.

    A rebuild is also needed when a checkpointed partition is missing, for example after a crash between
    dropping a partition and moving its replacement into place.
    """
    try:
        checkpoint = json.loads(warehouse.folder.read_text(_CHECKPOINT_FILE))
    except ValueError:
        return None
    has_all_partitions = set(checkpoint["partitions"]) <= set(
        warehouse.staging.partitions()
    )
    return (
        Extent(
            frozenset(checkpoint["loads"]),
            datetime.fromisoformat(checkpoint["through"]),
        )
        if has_all_partitions
        else None
    )


def compact_history(
    warehouse: Warehouse, cutoff_date: date, parsed: DataFrame | None = None
) -> None:
    """Compact any uncompacted months before the month of `cutoff_date`, reading staging or its `parsed` copy."""
    past_months = {
        month
        for month in _distinct_months(warehouse.staging.dates())
        if month < cutoff_date.replace(day=1)
    }
    _compact_months(warehouse, past_months - set(warehouse.month_ends.dates()), parsed)


def history_from(warehouse: Warehouse, start_date: date) -> DataFrame:
    """Return all snapshots from `start_date` onwards, plus enough history for their deltas and both dimensions."""
    up_to_date_months = set(warehouse.month_ends.dates()) - _distinct_months(
        warehouse.staging.revised_dates()
    )
    months = sorted(
        month for month in up_to_date_months if month < start_date.replace(day=1)
    )
    snapshots = warehouse.staging.read().select(*schemas.SNAPSHOT)
    if not months:
        return snapshots
    compacted_df = (
        warehouse.month_ends.read().where(F.col("month").isin(months)).drop("month")
    )
    return snapshots.where(
        ~staging.snapshot_month().isin(months).eqNullSafe(True)
    ).unionByName(compacted_df)


def recent_metrics(warehouse: Warehouse, lookback_days: int) -> DataFrame:
    """Return daily metrics starting `lookback_days` before the latest date with a fully keyed snapshot.

    For compacted months, only the month-end snapshots are read.
    """
    keyed_df = filter_fully_keyed(warehouse.staging.read())
    dates = reversed(warehouse.staging.dates())
    latest_date = next(
        (
            day
            for day in dates
            if not keyed_df.where(F.col("snapshot_date") == day).isEmpty()
        ),
        date.min,
    )
    start_date = date.fromordinal(max(latest_date.toordinal() - lookback_days, 1))
    return daily_metrics(history_from(warehouse, start_date)).where(
        F.col("snapshot_date") >= start_date
    )


def _parse_batch(
    warehouse: Warehouse, raw_df: DataFrame, batch_name: str
) -> ParsedBatch:
    """Parse once and deduplicate before writing, keeping the latest row per snapshot and a count per reject."""
    is_valid = F.col("reason").isNull()
    classified_df = staging.classify_raw(raw_df).withColumn(
        "raw_payload", F.when(~is_valid, F.col("raw_payload"))
    )
    keyed_df = classified_df.withColumn(
        "reject", F.when(~is_valid, F.struct(*schemas.RAW))
    )
    latest_row = F.max(
        ordering_struct(classified_df.columns, staging.LOAD_ORDER)
    ).alias("row")
    aggregated_df = aggregate_by_key(
        keyed_df,
        [*schemas.SNAPSHOT_KEY, "reject"],
        latest_row,
        F.count("*").alias("copies"),
    )
    deduplicated_df = materialize(
        aggregated_df.select("row.*", "copies"), warehouse.spark
    )
    rejects = deduplicated_df.where(~is_valid).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return ParsedBatch(
        deduplicated_df.where(is_valid).select(*schemas.STAGING),
        rejects.withColumn("batch", F.lit(batch_name)),
    )


def _rebuild_staging(warehouse: Warehouse, raw_df: DataFrame) -> ParsedBatch:
    batch = _parse_batch(warehouse, raw_df, "initial")
    # Clear the checkpoint so that a failure after this point triggers another rebuild.
    warehouse.folder.write_text(_CHECKPOINT_FILE, "")
    warehouse.month_ends.clear()
    run_concurrently(
        warehouse.spark,
        partial(warehouse.staging.replace, batch.typed),
        partial(warehouse.rejects.replace, batch.rejects),
    )
    return batch


def _write_checkpoint(warehouse: Warehouse, extent: Extent) -> None:
    checkpoint = {
        "loads": sorted(extent.loads),
        "through": extent.through,
        "partitions": warehouse.staging.partitions(),
    }
    warehouse.folder.write_text(_CHECKPOINT_FILE, json.dumps(checkpoint, default=str))


def _compact_months(
    warehouse: Warehouse, months: set[date], parsed: DataFrame | None = None
) -> None:
    if months:
        staging_df = warehouse.staging.read() if parsed is None else parsed
        snapshots = staging_df.where(staging.snapshot_month().isin(months))
        warehouse.month_ends.replace_partitions(staging.month_ends(snapshots))


def _distinct_months(dates: Collection[date | None]) -> set[date]:
    return {day.replace(day=1) for day in dates if day}

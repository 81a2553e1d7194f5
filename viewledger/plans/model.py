"""The modelling job: builds staging, both dimensions and the fact table from the raw table."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger import schemas
from viewledger.concurrency import run_concurrently
from viewledger.functions.times import time_literal, to_micros, utc_now
from viewledger.models import marts
from viewledger.models.metrics import daily_metrics
from viewledger.operators.merge import compare_rows, upsert_partitions
from viewledger.plans.stage import compact_history, history_from, refresh_staging
from viewledger.schemas import SNAPSHOT_KEY
from viewledger.storage import materialize, scratch_scope
from viewledger.warehouse import Warehouse


def run_models(
    warehouse: Warehouse,
    full_refresh: bool = False,
    now: datetime | None = None,
    change_feed: bool = False,
) -> None:
    """Refresh every layer. `full_refresh` rebuilds them all, which also corrects historical dates.

    With `change_feed`, an incremental merge also publishes the changed fact rows; a full refresh has no change feed.
    """
    if full_refresh and change_feed:
        raise ValueError("Only a merge has a change feed, not a full refresh")
    with scratch_scope(warehouse.spark):
        parsed = refresh_staging(warehouse, full_refresh, keep_parsed=full_refresh)
        refresh_marts(warehouse, full_refresh, now, change_feed, parsed)


def refresh_marts(
    warehouse: Warehouse,
    full_refresh: bool = False,
    now: datetime | None = None,
    change_feed: bool = False,
    parsed: DataFrame | None = None,
) -> None:
    """Refresh the fact table, dimensions and views from the stored staging table.

    If given, `parsed` is read instead of staging. It is the copy of all snapshots produced by a staging rebuild.
    """
    if not full_refresh:
        compact_history(warehouse, get_lookback_start(warehouse) or date.min)
    refresh_fact_without_feed = partial(
        refresh_fact, full_refresh=full_refresh, parsed=parsed
    )
    update_fact = refresh_fact_with_feed if change_feed else refresh_fact_without_feed
    run_concurrently(
        warehouse.spark,
        partial(update_fact, warehouse, now=now),
        partial(refresh_dimensions, warehouse, parsed),
        partial(publish_views, warehouse),
    )
    if parsed is not None:
        # Compact now, or the next merge would have to gather each video's snapshots from every date partition.
        compact_history(warehouse, get_lookback_start(warehouse) or date.min, parsed)


def publish_views(warehouse: Warehouse) -> None:
    """Register staging and the daily metrics as the temp views `stg_videos` and `daily_video_metrics`."""
    staging_df = warehouse.staging.read()
    staging_df.createOrReplaceTempView("stg_videos")
    daily_metrics(staging_df).select(*schemas.DAILY_METRICS).createOrReplaceTempView(
        "daily_video_metrics"
    )


def publish_marts(warehouse: Warehouse) -> None:
    """Register the currently stored fact and dimension tables as temp views. Nothing is built or written."""
    warehouse.dim_videos.read().createOrReplaceTempView("dim_videos")
    warehouse.dim_channels.read().createOrReplaceTempView("dim_channels")
    warehouse.fact.read().createOrReplaceTempView("fct_daily_video_performance")


def run_sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run ad hoc Spark SQL against the stored layers. Their temp views stay registered in the session."""
    run_concurrently(
        warehouse.spark,
        partial(publish_views, warehouse),
        partial(publish_marts, warehouse),
    )
    return warehouse.spark.sql(statement)


def refresh_dimensions(warehouse: Warehouse, parsed: DataFrame | None = None) -> None:
    """Rebuild and overwrite the video and channel dimensions."""
    snapshots = history_from(warehouse, date.max) if parsed is None else parsed
    run_concurrently(
        warehouse.spark,
        partial(warehouse.dim_videos.replace, marts.build_video_dimension(snapshots)),
        partial(
            warehouse.dim_channels.replace, marts.build_channel_dimension(snapshots)
        ),
    )


def get_lookback_start(warehouse: Warehouse) -> date | None:
    """Return the latest fact date minus the lookback window, or None if the fact table has no dated rows."""
    dates = warehouse.fact.dates()
    return (
        date.fromordinal(max(dates[-1].toordinal() - warehouse.lookback_days, 1))
        if dates
        else None
    )


def refresh_fact(
    warehouse: Warehouse,
    full_refresh: bool = False,
    now: datetime | None = None,
    parsed: DataFrame | None = None,
) -> None:
    """Build the fact table in full, or upsert the dates in the lookback window.

    The lookback filter is applied after the deltas are computed: a snapshot that arrived too late to be merged
    still serves as the previous snapshot for later dates.
    """
    if full_refresh or not warehouse.fact.exists():
        metrics = daily_metrics(
            history_from(warehouse, date.min) if parsed is None else parsed
        )
        # The surrogate key does not compress, so compute it after repartitioning for the write.
        warehouse.fact.replace(
            stamped(marts.build_fact(warehouse.fact.deal(metrics)), now), dealt=True
        )
    else:
        warehouse.fact.fold()
        start_date = get_lookback_start(warehouse)
        upsert_partitions(
            warehouse.fact,
            stamped(_build_facts_since(warehouse, start_date), now),
            SNAPSHOT_KEY,
            _is_on_or_after(start_date),
        )


def refresh_fact_with_feed(
    warehouse: Warehouse, now: datetime | None = None
) -> DataFrame:
    """Run the same merge as `refresh_fact` and return only the inserted or changed rows.

    The changes are written to a per-run partition of `fact_changes` before the merge. If the run fails between
    the two writes, the retry publishes them again, which is harmless for consumers that upsert.
    """
    warehouse.fact.fold()
    now = now or utc_now()
    start_date = get_lookback_start(warehouse)
    run_id = to_micros(now)
    with scratch_scope(warehouse.spark):
        source_df = materialize(_build_facts_since(warehouse, start_date))
        changes = diff_facts(
            warehouse.facts().where(_is_on_or_after(start_date)), source_df, "old"
        )
        feed_table = warehouse.log(
            "fact_changes", {**dict(changes.dtypes), "run": "bigint"}, ["run"]
        )
        feed_table.replace_partitions(changes.withColumn("run", F.lit(run_id)))
        upsert_partitions(
            warehouse.fact,
            stamped(source_df, now),
            SNAPSHOT_KEY,
            _is_on_or_after(start_date),
        )
    return feed_table.read().where(F.col("run") == run_id).drop("run")


def diff_facts(before: DataFrame, after: DataFrame, prefix: str) -> DataFrame:
    """Return the new or changed fact rows in `after`, with their previous view counts in `prefix` columns."""
    changes = compare_rows(before, after, SNAPSHOT_KEY).where(
        F.col("change_type") != "unchanged"
    )
    previous_cols = [
        F.col("old")[name].alias(f"{prefix}_{name}")
        for name in ("daily_views", "cumulative_views")
    ]
    return changes.select(*schemas.FACT, "change_type", *previous_cols)


def stamped(facts: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add the run timestamp to the fact rows as `updated_at`."""
    return facts.withColumn("updated_at", time_literal(now or utc_now()))


def _build_facts_since(warehouse: Warehouse, first: date | None) -> DataFrame:
    return marts.build_fact(
        daily_metrics(history_from(warehouse, first or date.min)).where(
            _is_on_or_after(first)
        )
    )


def _is_on_or_after(first: date | None) -> Column:
    return F.lit(True) if first is None else F.col("snapshot_date") >= first

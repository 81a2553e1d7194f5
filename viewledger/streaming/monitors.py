"""Streaming monitors for the daily pipeline: channel freshness, API error rates and unhydrated videos."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewledger.functions.parsing import with_nested_json
from viewledger.functions.times import (
    MICROS_PER_MINUTE,
    epoch_micros,
    floor_div,
    hours_between,
)
from viewledger.models.staging import classify_raw
from viewledger.operators.joins import join_lookup
from viewledger.operators.merge import null_safe_isin, collect_partition_values, upsert
from viewledger.operators.snapshots import (
    drop_null_rows,
    max_value_subquery,
    union_batches,
)
from viewledger.quality.freshness import freshness_status
from viewledger.sources.responses import is_successful_call
from viewledger.storage import Table, materialize
from viewledger.streaming.runner import start_stream
from viewledger.warehouse import Warehouse

THROTTLING_STATUSES = (403, 429)
HYDRATION_WINDOW_MICROS = 30 * MICROS_PER_MINUTE

_CHANNEL_FRESHNESS_COLUMNS = {
    "channel_id": "string",
    "rows_received": "bigint",
    "newest_ingested_at": "timestamp_ntz",
    "newest_snapshot_date": "date",
    "status": "string",
}
_ERROR_RATE_COLUMNS = {
    "endpoint": "string",
    "window_start": "timestamp_ntz",
    "calls": "bigint",
    "failures": "bigint",
    "throttled": "bigint",
    "timeouts": "bigint",
    "failure_rate": "double",
}
_LISTING_COLUMNS = {
    "call_id": "bigint",
    "video_id": "string",
    "execution_date": "date",
    "playlist_id": "string",
    "listed_at": "timestamp_ntz",
}
_DETAIL_SLOT_COLUMNS = {
    "execution_date": "date",
    "video_id": "string",
    "first": "bigint",
    "last": "bigint",
    "slot": "bigint",
}


def _freshness_table(warehouse: Warehouse) -> Table:
    return warehouse.table("channel_freshness", _CHANNEL_FRESHNESS_COLUMNS)


def channel_freshness(warehouse: Warehouse) -> DataFrame:
    """Return each channel's freshness status as of the latest micro-batch."""
    return _freshness_table(warehouse).read()


def start_channel_freshness(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Detect stale channels by comparing each channel's latest ingestion time with the overall latest.

    Any micro-batch can change every channel's status, so the whole table is overwritten each time. Malformed rows
    and rows without a channel are grouped under a null key, which only contributes to the overall latest time.
    """
    channel_id = F.when(F.col("reason").isNull(), F.col("channel_id")).alias(
        "channel_id"
    )
    totals_df = (
        classify_raw(raw, topics=False)
        .groupBy(channel_id)
        .agg(
            F.count("*").alias("rows_received"),
            F.max("ingested_at").alias("newest_ingested_at"),
            F.max("snapshot_date").alias("newest_snapshot_date"),
        )
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        channels = materialize(batch_df, warehouse.spark)
        lag_hours = hours_between(
            F.col("newest_ingested_at"),
            max_value_subquery(channels, "newest_ingested_at"),
        )
        _freshness_table(warehouse).replace(
            drop_null_rows(channels, "channel_id").withColumn(
                "status", freshness_status(lag_hours)
            )
        )

    return start_stream(
        warehouse, "channel_freshness", totals_df, write_batch, every, "complete"
    )


def _error_rate_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "api_error_rates", {**_ERROR_RATE_COLUMNS, "day": "date"}, ["day"]
    )


def api_error_rates(warehouse: Warehouse) -> DataFrame:
    """Return the error metrics for every endpoint and window with at least one call."""
    return _error_rate_table(warehouse).read().drop("day")


def start_api_error_rates(
    warehouse: Warehouse,
    channels: DataFrame,
    playlists: DataFrame,
    videos: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Count calls, failures, throttled calls and timeouts per endpoint in 10-minute windows sliding by 5 minutes.

    Window state is never evicted. It grows with time rather than call volume, by 864 small rows per day.
    """
    calls_by_endpoint = {"channels": channels, "playlists": playlists, "videos": videos}
    calls_df = union_batches(
        *(
            df.select(F.lit(name).alias("endpoint"), "called_at", "http_status")
            for name, df in calls_by_endpoint.items()
        )
    )
    error_rates_df = (
        calls_df.groupBy("endpoint", F.window("called_at", "10 minutes", "5 minutes"))
        .agg(
            F.count("*").alias("calls"),
            F.count_if(~is_successful_call()).alias("failures"),
            F.count_if(F.col("http_status").isin(*THROTTLING_STATUSES)).alias(
                "throttled"
            ),
            F.count_if(F.col("http_status").isNull()).alias("timeouts"),
        )
        .withColumns(
            {
                "window_start": F.col("window.start"),
                "day": F.to_date("window.start"),
                "failure_rate": F.col("failures") / F.col("calls"),
            }
        )
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        upsert(
            _error_rate_table(warehouse),
            materialize(batch_df, warehouse.spark),
            ["endpoint", "window_start"],
        )

    return start_stream(
        warehouse, "api_error_rates", error_rates_df, write_batch, every, "update"
    )


def _listing_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "listings",
        {**_LISTING_COLUMNS, "hydrated": "boolean", "slot": "bigint"},
        ["slot"],
    )


def get_unhydrated_videos(warehouse: Warehouse) -> DataFrame:
    """Return the playlist listings that have no matching video details yet."""
    return (
        _listing_table(warehouse)
        .read()
        .where(~F.col("hydrated"))
        .select(*_LISTING_COLUMNS)
    )


def start_hydration_watch(
    warehouse: Warehouse,
    playlists: DataFrame,
    videos: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Match each listed video to details fetched within the next 30 minutes for the same execution date.

    A stream-stream join would need a watermark and drop late calls, so both sides are stored in tables partitioned
    by 30-minute slot. Only the first and last detail fetch times are kept per video and slot. A listing is hydrated
    if the last fetch in its slot is at or after it, or the first fetch in the next slot is within the window. Each
    listing therefore joins to at most two rows, and a micro-batch rewrites only the slots around its calls.
    """
    listing_table = _listing_table(warehouse)
    detail_table = warehouse.table("detail_slots", _DETAIL_SLOT_COLUMNS, ["slot"])
    listing_events_df = _extract_video_ids(
        playlists, "contentDetails:struct<videoId:string>", "contentDetails.videoId"
    )
    detail_events_df = _extract_video_ids(videos, "id:string", "id")

    def write_batch(batch_df: DataFrame, _: int) -> None:
        events_df = materialize(batch_df, warehouse.spark)
        batch_slots = set(collect_partition_values(events_df, "slot"))
        is_listing = F.col("playlist_id").isNotNull()
        called_at_micros = epoch_micros(F.col("called_at"))
        new_details_df = events_df.where(~is_listing).withColumns(
            {"first": called_at_micros, "last": called_at_micros}
        )
        detail_table.replace_partitions(
            detail_table.read()
            .where(null_safe_isin("slot", batch_slots))
            .unionByName(new_details_df.select(*_DETAIL_SLOT_COLUMNS))
            .groupBy("execution_date", "video_id", "slot")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        )
        affected_slots = batch_slots | {slot - 1 for slot in batch_slots}
        listings_df = (
            listing_table.read()
            .where(null_safe_isin("slot", affected_slots))
            .drop("hydrated")
            .unionByName(
                events_df.where(is_listing).withColumnRenamed("called_at", "listed_at")
            )
            .distinct()
        )
        details_df = detail_table.read().where(
            null_safe_isin(
                "slot", affected_slots | {slot + 1 for slot in affected_slots}
            )
        )
        listing_table.replace_partitions(_with_hydrated_flag(listings_df, details_df))

    events_df = listing_events_df.unionByName(
        detail_events_df, allowMissingColumns=True
    )
    return start_stream(warehouse, "hydration", events_df, write_batch, every)


def _extract_video_ids(
    calls_df: DataFrame, item_schema: str, id_path: str
) -> DataFrame:
    """Return one row per successful call and distinct video ID in its response."""
    responses_df = with_nested_json(
        calls_df.where(is_successful_call()),
        F.col("body"),
        f"struct<items:array<struct<{item_schema}>>>",
        "answer",
    )
    return responses_df.select(
        *(
            name
            for name in ("call_id", "execution_date", "playlist_id", "called_at")
            if name in calls_df.columns
        ),
        F.explode(F.array_distinct(F.array_compact(f"answer.items.{id_path}"))).alias(
            "video_id"
        ),
        floor_div(epoch_micros(F.col("called_at")), HYDRATION_WINDOW_MICROS).alias(
            "slot"
        ),
    )


def _with_hydrated_flag(listings_df: DataFrame, details_df: DataFrame) -> DataFrame:
    join_keys = ["execution_date", "video_id", "slot"]
    same_slot_df = details_df.drop("first")
    next_slot_df = details_df.drop("last").withColumn("slot", F.col("slot") - 1)
    listed_at_micros = epoch_micros(F.col("listed_at"))
    is_hydrated = (F.col("last") >= listed_at_micros) | (
        F.col("first") <= listed_at_micros + HYDRATION_WINDOW_MICROS
    )
    return join_lookup(
        join_lookup(listings_df, same_slot_df, join_keys), next_slot_df, join_keys
    ).withColumn("hydrated", is_hydrated.eqNullSafe(True))

"""The extraction job: look up roster channels, list their videos, fetch video details and land the payloads.

A run is one roster on one date. It fetches the full catalogue of each of its channels, and if any channel
fails, the run fails without landing data. All runs are processed together, and a channel that appears in
several rosters is fetched only once.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger import schemas
from viewledger.concurrency import run_concurrently
from viewledger.functions.times import (
    epoch_micros,
    epoch_seconds,
    floor_div,
    to_micros,
    utc_now,
)
from viewledger.operators.joins import join_lookup
from viewledger.operators.snapshots import drop_null_rows
from viewledger.sources import responses
from viewledger.sources.landing import PAYLOAD, LandingZone
from viewledger.sources.responses import PAGINATION_KEY
from viewledger.sources.roster import read_roster_files, parse_roster_entries
from viewledger.sources.service import VideoService
from viewledger.storage import materialize
from viewledger.warehouse import Warehouse

RUN_KEY = ("config_path", "execution_date")
STAGES = ("roster", "lookup", "listing", "details")
SUMMARY_COLUMNS = (
    *RUN_KEY,
    "status",
    "failed_stage",
    "channel_count",
    "records_extracted",
)


class ExtractionError(RuntimeError):
    """Raised when a roster's run failed and landed no data."""


@dataclass(frozen=True)
class Extraction:
    """Extraction output: one row per run in `runs`, the `records` of successful runs, and a per-entry `log`."""

    runs: DataFrame
    records: DataFrame
    log: DataFrame

    @property
    def failures(self) -> DataFrame:
        return drop_null_rows(self.log, "failed_stage").select(
            *RUN_KEY, "entry_no", "channel_id", "failed_stage"
        )


def extract_snapshots(
    rosters: DataFrame,
    service: VideoService,
    dates: Sequence[date],
    published_after: datetime | None = None,
) -> Extraction:
    """Extract every roster for every date. With `published_after`, each listing stops at its first older item.

    A failed run reports `failed_stage`, the earliest stage in which any of its channels failed, and
    `failed_channel`, the first channel that failed in that stage.
    """
    entries = _resolve_roster_entries(rosters, service, dates)
    playlists = (
        drop_null_rows(entries, "playlist_id").select(*PAGINATION_KEY).distinct()
    )
    pages = _list_videos(playlists, service, published_after)
    failed_playlists = pages.where(~F.col("listed")).select(*PAGINATION_KEY)
    batches = _fetch_details(
        responses.explode_playlist_items(
            pages.join(failed_playlists, list(PAGINATION_KEY), "left_anti")
        ),
        service,
    )
    playlist_stats = (
        pages.drop("items")
        .unionByName(batches.drop("items"), allowMissingColumns=True)
        .groupBy(*PAGINATION_KEY)
        .agg(
            F.bool_and("listed").alias("listed"),
            F.bool_and("hydrated").alias("hydrated"),
            F.sum("videos").alias("videos"),
            F.sum("records").alias("records"),
            responses.aggregate_call_stats().alias("spent"),
        )
    )
    entry_results = materialize(
        _with_run_totals(
            join_lookup(entries, playlist_stats, PAGINATION_KEY).withColumn(
                "stage", _failing_stage()
            )
        )
    )

    successful_entries = entry_results.where(F.col("status") == "SUCCESS").select(
        "config_path", *PAGINATION_KEY
    )
    records = batches.join(successful_entries, list(PAGINATION_KEY)).select(
        *RUN_KEY, F.inline_outer("items")
    )
    return Extraction(
        _summarise_runs(entry_results),
        drop_null_rows(records, "video_id").select(*RUN_KEY, *schemas.RECORD),
        _log(entry_results),
    )


def land_extraction(
    extraction: Extraction, landing: LandingZone, now: datetime | None = None
) -> DataFrame:
    """Write one payload per non-empty run to the landing zone; return the runs with `bytes` and `location`."""
    # Append a hash of the roster path to the timestamp so runs that start in the same second get distinct IDs.
    roster_hash = F.lpad(F.conv(F.hex(F.xxhash64("config_path")), 16, 10), 20, "0")
    payload_id = F.concat(F.lit(str(epoch_seconds(now or utc_now()))), roster_hash)
    record = F.struct(*schemas.RECORD).alias("record")
    records = extraction.records.select(
        "execution_date", payload_id.alias("payload"), record
    )
    runs = extraction.runs.withColumn("payload", payload_id)
    counts = runs.select(*PAYLOAD, F.col("records_extracted").alias("records")).where(
        F.col("records") > 0
    )
    payloads = landing.land_payloads(records.hint("rebalance", *PAYLOAD), counts)
    landed = runs.join(payloads, list(PAYLOAD), "left")
    return landed.select(
        *runs.columns, F.zeroifnull("bytes").alias("bytes"), "location"
    )


def extract_and_land(
    landing: LandingZone,
    rosters: DataFrame,
    service: VideoService,
    dates: Sequence[date],
    published_after: datetime | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Extract and land every run, and return the runs. A failed run does not abort the others; see `raise_if_failed`.

    If a warehouse is given, the runs are appended to its `extract_runs` table and their entries to `extract_log`.
    Runs that are processed together report the same `elapsed_ms`.
    """
    started_at = utc_now()
    extraction = extract_snapshots(rosters, service, dates, published_after)
    runs = land_extraction(extraction, landing)
    runs = runs.withColumn(
        "elapsed_ms",
        F.lit((utc_now() - started_at) // timedelta(milliseconds=1)).cast("bigint"),
    )
    if warehouse is None:
        return runs
    attempt_id = to_micros(started_at)
    run_concurrently(
        landing.spark,
        partial(
            warehouse.extract_runs.replace_partitions,
            runs.withColumn("attempt", F.lit(attempt_id)),
        ),
        partial(
            warehouse.extract_log.replace_partitions,
            extraction.log.withColumn("attempt", F.lit(attempt_id)),
        ),
    )
    return (
        warehouse.extract_runs.read()
        .where(F.col("attempt") == attempt_id)
        .drop("attempt")
    )


def run_extract(
    landing: LandingZone,
    roster_path: str,
    service: VideoService,
    execution_date: date,
    published_after: datetime | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run `extract_and_land` on a roster file or directory for one date. Raise FileNotFoundError if no roster exists."""
    rosters = read_roster_files(landing.spark, roster_path)
    return extract_and_land(
        landing, rosters, service, [execution_date], published_after, warehouse
    )


def raise_if_failed(runs: DataFrame) -> None:
    """Raise ExtractionError if any run failed, reporting one failed roster and its failing channel."""
    sample_failure = F.min(F.struct("config_path", "failed_stage", "failed_channel"))
    failure_count, first_failure = (
        runs.where(F.col("status") == "FAILED")
        .agg(F.count("*"), sample_failure)
        .first()
    )
    if failure_count:
        channel_suffix = (
            f" for channel {first_failure.failed_channel}"
            if first_failure.failed_channel
            else ""
        )
        raise ExtractionError(
            f"{failure_count} run(s) failed, among them {first_failure.config_path} in its {first_failure.failed_stage}{channel_suffix}"
        )


def _resolve_roster_entries(
    rosters: DataFrame, service: VideoService, dates: Sequence[date]
) -> DataFrame:
    """Return one row per roster entry and date, with its `playlist_id` if the channel lookup found one."""
    entries = parse_roster_entries(rosters, keep_empty=True).withColumn(
        "execution_date", F.explode(F.lit(list(dates)).cast("array<date>"))
    )
    request_cols = list(schemas.CHANNEL_REQUEST)
    calls = service.channel_calls(
        drop_null_rows(entries, "channel_id").select(*request_cols)
    )
    resolved = responses.resolve_playlists(calls, "spent")
    lookups = resolved.select(
        *request_cols, "playlist_id", F.col("spent").alias("lookup")
    )
    return materialize(join_lookup(entries.drop("topic"), lookups, request_cols))


def _list_videos(
    playlists: DataFrame, service: VideoService, published_after: datetime | None
) -> DataFrame:
    """Fetch the playlist pages. `listed` is true if the request got a response and every video has an ID."""
    pages = responses.paginate_playlists(
        service.playlist_calls(playlists, published_after), published_after
    )
    has_missing_id = F.exists(
        "items", lambda item: item["videoId"].isNull()
    ).eqNullSafe(True)
    is_listed = ((F.col("outcome") != "unanswered") & ~has_missing_id).alias("listed")
    return materialize(
        pages.select(
            *PAGINATION_KEY,
            "page_no",
            "items",
            "spent",
            is_listed,
            F.array_size("items").alias("videos"),
        )
    )


def _fetch_details(items: DataFrame, service: VideoService) -> DataFrame:
    """Fetch video details, one row per playlist and request. `hydrated` is true if all its `items` are valid.

    Duplicate requests within a playlist are sent once, so only the first row has call stats in `spent`.
    """
    request_cols = list(schemas.DETAIL_REQUEST)
    batches = responses.build_id_batches(items)
    detail_responses = responses.parse_detail_responses(
        service.video_calls(batches.select(*request_cols))
    )
    all_valid = F.coalesce(
        F.forall("items", lambda item: item["problem"].isNull()), F.lit(False)
    )
    is_first = (
        ~F.lag("playlist_id")
        .over(Window.partitionBy(*request_cols).orderBy(*PAGINATION_KEY))
        .eqNullSafe(F.col("playlist_id"))
    )
    return materialize(
        join_lookup(
            batches.withColumn("is_first", is_first), detail_responses, request_cols
        ).select(
            *PAGINATION_KEY,
            "items",
            all_valid.alias("hydrated"),
            F.array_size("items").alias("records"),
            F.when(F.col("is_first"), F.col("spent")).alias("spent"),
        )
    )


def _failing_stage() -> Column:
    """Return the index of the first stage in which a roster entry fails, or null if all stages pass."""
    is_entry = F.col("entry_no").isNotNull()
    failure_conditions = {
        "roster": F.col("problem").isNotNull(),
        "lookup": is_entry & F.col("playlist_id").isNull(),
        "listing": is_entry & ~F.col("listed").eqNullSafe(True),
        "details": F.col("hydrated").eqNullSafe(False),
    }
    return F.coalesce(
        *(
            F.when(failure_conditions[stage], index)
            for index, stage in enumerate(STAGES)
        )
    )


def _stage_name(index: Column) -> Column:
    return F.get(F.lit(list(STAGES)), index).alias("failed_stage")


def _with_run_totals(entries: DataFrame) -> DataFrame:
    """Add run-level status and totals to each entry. A run covers one roster file, which bounds the window size."""
    ordered_window = Window.partitionBy(*RUN_KEY).orderBy("entry_no")
    run_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_failure = F.min(
        F.when(F.col("stage").isNotNull(), F.struct("stage", "entry_no", "channel_id"))
    ).over(run_window)
    return entries.withColumns(
        {
            "opens_run": F.row_number().over(ordered_window) == 1,
            "failure": first_failure,
            "status": F.when(first_failure.isNull(), "SUCCESS").otherwise("FAILED"),
            "channel_count": F.count("entry_no").over(run_window),
            "records_extracted": F.zeroifnull(
                F.when(first_failure.isNull(), F.sum("records").over(run_window))
            ),
        }
    )


def _summarise_runs(entries: DataFrame) -> DataFrame:
    failed_stage = _stage_name(F.col("failure.stage"))
    failed_channel = F.col("failure.channel_id").alias("failed_channel")
    return entries.where("opens_run").select(
        *RUN_KEY,
        "status",
        failed_stage,
        "channel_count",
        "records_extracted",
        failed_channel,
    )


def _log(entries: DataFrame) -> DataFrame:
    """Build the log of each entry's counts, quota usage and duration, whether or not its run landed.

    A failed entry has its `failed_stage` set and null metrics.
    """
    started_at = F.least("lookup.earliest", "spent.earliest")
    ended_at = F.greatest("lookup.latest", "spent.latest")
    metrics = {
        "video_count": F.zeroifnull("videos"),
        "records_fetched": F.zeroifnull("records"),
        "quota_units": F.col("lookup.calls") + F.col("spent.calls"),
        "duration_ms": floor_div(
            epoch_micros(ended_at) - epoch_micros(started_at), 1000
        ),
    }
    return entries.where(
        F.col("entry_no").isNotNull() | F.col("stage").isNotNull()
    ).select(
        *RUN_KEY,
        "entry_no",
        "channel_id",
        "name",
        F.col("status").alias("run_status"),
        *(
            F.when(F.col("stage").isNull(), value).alias(name)
            for name, value in metrics.items()
        ),
        _stage_name(F.col("stage")),
    )

"""Extract, land, load, model, check and report on daily snapshots of video counters.

Results are printed as JSON Lines. The exit status is 1 if a run, a load or a check failed.
"""

import argparse
import json
import logging
import os
import pkgutil
import sys
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger import catalogue, schemas
from viewledger.functions.times import utc_now
from viewledger.operators.merge import LOOKBACK_DAYS
from viewledger.plans import (
    check,
    daily,
    extract,
    load,
    model,
    retention,
    summaries,
    upkeep,
)
from viewledger.quality.freshness import source_freshness
from viewledger.session import configure, create_local_session
from viewledger.sources import payload_files
from viewledger.sources.http_fetch import API_KEY_ENV_VAR, HttpFetcher
from viewledger.sources.landing import LandingZone
from viewledger.sources.roster import read_roster_files
from viewledger.sources.service import LiveService, RecordedService, VideoService
from viewledger.streaming.ingest import start_ingest
from viewledger.warehouse import Warehouse

Arguments = argparse.Namespace

_HANDLED_ERRORS = (
    check.ChecksFailedError,
    extract.ExtractionError,
    load.LoadAborted,
    FileExistsError,
    FileNotFoundError,
)


def _extract(spark: SparkSession, args: Arguments) -> None:
    """Fetch the videos of every channel in the roster and write them to the landing zone."""
    landing = LandingZone(spark, args.landing)
    log_warehouse = Warehouse(spark, args.log_to) if args.log_to else None
    runs = extract.run_extract(
        landing,
        args.roster,
        _create_service(spark, args),
        args.date,
        args.published_after,
        log_warehouse,
    )
    _print_rows(runs)
    extract.raise_if_failed(runs)


def _land(spark: SparkSession, args: Arguments) -> None:
    """Write externally extracted flat records to the landing zone, one payload per snapshot date."""
    records_df = spark.read.schema(schemas.to_ddl(schemas.RECORD)).parquet(args.records)
    _print_json(
        LandingZone(spark, args.landing)
        .land_by_snapshot_date(records_df, args.number)
        .report()
    )


def _show_runs(spark: SparkSession, args: Arguments) -> None:
    """Show the logged extraction runs for a date range, or their per-channel results and API usage."""
    warehouse = Warehouse(spark, args.warehouse)
    table = warehouse.extract_log if args.channels else warehouse.extract_runs
    partitions = [
        f"execution_date={day}"
        for day in table.dates()
        if args.first <= day <= args.last
    ]
    _write_or_print(table.read_partitions(partitions), args.output)


def _audit_calls(spark: SparkSession, args: Arguments) -> None:
    """Audit the API calls logged during extraction."""
    _write_or_print(
        catalogue.run_call_audit(spark, args.audit, args.call_log), args.output
    )


def _show_manifest(spark: SparkSession, args: Arguments) -> None:
    """List the landed files for a date range, with their size, validity and record count."""
    landing = LandingZone(spark, args.landing)
    _write_or_print(
        payload_files.manifest(landing.files(landing.dates(args.first, args.last))),
        args.output,
    )


def _load(spark: SparkSession, args: Arguments) -> None:
    """Atomically append a date's landed files to the raw table."""
    _print_json(
        asdict(
            load.load_partition(
                _open_warehouse(spark, args),
                LandingZone(spark, args.landing),
                args.date,
            )
        )
    )


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Append the landed files that this command has not loaded yet."""
    start_ingest(
        _open_warehouse(spark, args), LandingZone(spark, args.landing), args.every
    ).awaitTermination()


def _build_models(spark: SparkSession, args: Arguments) -> None:
    """Update the staging, dimension and fact tables."""
    model.run_models(
        _open_warehouse(spark, args), args.full_refresh, change_feed=args.change_feed
    )


def _run_checks(spark: SparkSession, args: Arguments) -> None:
    """Run the nine data quality checks on the marts and store the failing rows."""
    report = check.audit_checks(_open_existing_warehouse(spark, args), args.date)
    _print_json(report.failures)
    report.raise_if_failed()


def _show_failures(spark: SparkSession, args: Arguments) -> None:
    """List the rows that failed the last check command."""
    _write_or_print(
        check.read_check_failures(_open_existing_warehouse(spark, args), args.check),
        args.output,
    )


def _check_freshness(spark: SparkSession, args: Arguments) -> None:
    """Check source freshness based on the age of the latest load."""
    freshness = source_freshness(_open_warehouse(spark, args).raw(), utc_now()).first()
    _print_json(freshness.asDict())
    if freshness.status == "error":
        raise check.ChecksFailedError("The raw table is stale")


def _run_daily(spark: SparkSession, args: Arguments) -> None:
    """Extract, load, model and check one date."""
    stages = daily.STAGES[daily.STAGES.index(args.start_at) :]
    extract_inputs = (
        (read_roster_files(spark, args.roster), _create_service(spark, args))
        if "extract" in stages
        else (None, None)
    )
    job = daily.DailyJob(
        _open_warehouse(spark, args),
        LandingZone(spark, args.landing),
        *extract_inputs,
        args.retry_wait,
    )
    report = job.run(args.date, stages)
    if report.runs is not None:
        _print_rows(report.runs)
    if report.load is not None:
        _print_json(asdict(report.load))
    _print_json(report.checks.failures)
    report.raise_if_failed()


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Reload the landed files for a date range and rebuild the marts."""
    load_results = upkeep.backfill(
        _open_warehouse(spark, args),
        LandingZone(spark, args.landing),
        args.first,
        args.last,
    )
    for result in load_results:
        _print_json(asdict(result))
    if aborted_dates := [
        str(result.execution_date) for result in load_results if result.unsound_files
    ]:
        raise load.LoadAborted(f"Unsound files kept out {', '.join(aborted_dates)}")


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Repair fact rows affected by late-arriving data outside the lookback window."""
    _print_rows(
        upkeep.repair_drift(_open_existing_warehouse(spark, args))
        .groupBy("snapshot_date", "drift")
        .count()
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Write a raw table without the duplicates created by reloads."""
    compacted_df = upkeep.compact_raw(_open_warehouse(spark, args))
    _print_rows(
        compacted_df.agg(
            F.sum("copies").alias("rows_before"), F.count("*").alias("rows_after")
        )
    )


def _sketch(spark: SparkSession, args: Arguments) -> None:
    """Store the daily sketches used by approx_active_videos, starting at the earliest changed date."""
    first_changed_date = summaries.store_activity_sketches(_open_warehouse(spark, args))
    _print_json({"sketched_from": first_changed_date})


def _import(spark: SparkSession, args: Arguments) -> None:
    """Import an existing raw table into the warehouse's raw table."""
    Warehouse(spark, args.warehouse).import_raw(
        spark.read.schema(schemas.to_ddl(schemas.RAW)).parquet(args.raw)
    )


def _archive(spark: SparkSession, args: Arguments) -> None:
    """Split a copy of the raw table into rows retained for future merges and archived rows."""
    _print_json(
        retention.archive_raw(_open_warehouse(spark, args), args.horizon).report()
    )


def _erase(spark: SparkSession, args: Arguments) -> None:
    """Delete channels from the raw table and all downstream layers."""
    channels_df = spark.range(1).select(
        F.explode(F.lit(args.channel)).alias("channel_id")
    )
    _print_rows(
        retention.erase_channels(_open_existing_warehouse(spark, args), channels_df)
    )


def _run_sql(spark: SparkSession, args: Arguments) -> None:
    """Run Spark SQL on the warehouse tables."""
    _write_or_print(
        model.run_sql(_open_existing_warehouse(spark, args), args.statement),
        args.output,
    )


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export the fact table with current video and channel names for reporting tools."""
    warehouse = _open_existing_warehouse(spark, args)
    star_tables = (
        warehouse.facts(),
        warehouse.dim_videos.read(),
        warehouse.dim_channels.read(),
    )
    _print_json({"rows_exported": upkeep.export_star(warehouse, *star_tables).count()})


def _run_report(spark: SparkSession, args: Arguments) -> None:
    """Run a report or an audit on the warehouse."""
    _write_or_print(
        catalogue.run_report(
            _open_existing_warehouse(spark, args), args.report, args.rosters
        ),
        args.output,
    )


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Update a streaming job's tables, resuming from its last checkpoint."""
    catalogue.start_stream_job(
        _open_warehouse(spark, args), args.stream, args.calls, args.every
    ).awaitTermination()


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train a model on warehouse data and save it to the warehouse."""
    _print_json(
        {
            "rows_scored": catalogue.train_model(
                _open_existing_warehouse(spark, args), args.model, args.rosters
            ).count()
        }
    )


def _score(spark: SparkSession, args: Arguments) -> None:
    """Score the latest data with a saved model."""
    _write_or_print(
        catalogue.score_with_model(
            _open_existing_warehouse(spark, args), args.model, args.rosters
        ),
        args.output,
    )


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a query on a folder of exported tables."""
    _write_or_print(catalogue.QUERIES[args.query](spark, args.tables), args.output)


_OPTIONS = {
    "--date": dict(
        type=date.fromisoformat, help="the run's date; today in UTC by default"
    ),
    "--first": dict(
        type=date.fromisoformat,
        default=date.min,
        help="the first date; the oldest by default",
    ),
    "--last": dict(
        type=date.fromisoformat,
        default=date.max,
        help="the last date; the newest by default",
    ),
    "--landing": dict(required=True, help="the landing folder"),
    "--warehouse": dict(required=True, help="the folder of the stored tables"),
    "--history": dict(
        help="an existing raw table in Parquet, to count as loaded from now on"
    ),
    "--raw": dict(required=True, help="an existing raw table in Parquet"),
    "--horizon": dict(
        required=True,
        type=date.fromisoformat,
        help="the first date that is kept in full",
    ),
    "--number": dict(
        type=int,
        help="the payloads' number; by default the second of the newest extraction",
    ),
    "--log-to": dict(metavar="WAREHOUSE", help="add the runs to this warehouse's log"),
    "--channels": dict(
        action="store_true", help="one row per roster entry instead of per run"
    ),
    "--check": dict(metavar="NAME", help="only the rows that fail this check"),
    "channel": dict(nargs="+", metavar="CHANNEL_ID", help="the channels to erase"),
    "statement": dict(
        metavar="SQL", help="a query over the layers, such as dim_videos"
    ),
    "--records": dict(required=True, help="a Parquet table of flat video records"),
    "--roster": dict(required=True, help="a roster file, a folder of them or a glob"),
    "--rosters": dict(help="the rosters, for reports and models that need them"),
    "--call-log": dict(
        required=True,
        help="the folder that keeps all calls; replayed without --url or --fetch",
    ),
    "--calls": dict(help="the call log, for streams that watch the service"),
    "--url": dict(
        help=f"the service's base URL; executors take its key from {API_KEY_ENV_VAR}"
    ),
    "--fetch": dict(
        type=pkgutil.resolve_name,
        metavar="MODULE:FUNCTION",
        help="your own way to make a call",
    ),
    "--max-concurrency": dict(
        type=int, default=8, help="the most calls in flight at a time"
    ),
    "--published-after": dict(
        type=datetime.fromisoformat, help="end each listing at its first older video"
    ),
    "--start-at": dict(
        choices=daily.STAGES,
        default="extract",
        help="the stage to restart a stopped run from",
    ),
    "--retry-wait": dict(
        type=float,
        default=daily.RETRY_WAIT_SECONDS,
        help="seconds before a stage's second try",
    ),
    "--full-refresh": dict(
        action="store_true", help="rebuild every layer from the raw table"
    ),
    "--lookback-days": dict(
        type=int,
        help=f"how many earlier days a merge reopens; {LOOKBACK_DAYS} by default",
    ),
    "--change-feed": dict(
        action="store_true", help="add the rows that the merge changes to fact_changes"
    ),
    "--every": dict(
        metavar="INTERVAL",
        help="keep running and look for files this often, such as '5 minutes'",
    ),
    "--tables": dict(required=True, help="the folder of exported Parquet tables"),
    "--output": dict(
        help="write the result to this new folder as Parquet instead of printing it"
    ),
    "audit": dict(
        choices=catalogue.CALL_AUDITS,
        metavar="NAME",
        help=", ".join(catalogue.CALL_AUDITS),
    ),
    "report": dict(
        choices=catalogue.REPORTS, metavar="NAME", help=", ".join(catalogue.REPORTS)
    ),
    "stream": dict(
        choices=catalogue.STREAMS, metavar="NAME", help=", ".join(catalogue.STREAMS)
    ),
    "model": dict(
        choices=catalogue.MODELS, metavar="NAME", help=", ".join(catalogue.MODELS)
    ),
    "query": dict(
        choices=catalogue.QUERIES, metavar="NAME", help=", ".join(catalogue.QUERIES)
    ),
}
_WAREHOUSE_OPTIONS = ("--warehouse", "--history")
_SOURCE_OPTIONS = ("--roster", "--call-log", "--url", "--fetch", "--max-concurrency")
_COMMANDS = {
    "extract": (
        _extract,
        "--date",
        "--landing",
        *_SOURCE_OPTIONS,
        "--published-after",
        "--log-to",
    ),
    "land": (_land, "--records", "--landing", "--number"),
    "runs": (_show_runs, "--warehouse", "--first", "--last", "--channels", "--output"),
    "calls": (_audit_calls, "audit", "--call-log", "--output"),
    "manifest": (_show_manifest, "--landing", "--first", "--last", "--output"),
    "load": (_load, "--date", "--landing", *_WAREHOUSE_OPTIONS),
    "ingest": (_ingest, "--landing", *_WAREHOUSE_OPTIONS, "--every"),
    "model": (
        _build_models,
        *_WAREHOUSE_OPTIONS,
        "--lookback-days",
        "--full-refresh",
        "--change-feed",
    ),
    "check": (_run_checks, "--date", *_WAREHOUSE_OPTIONS),
    "failures": (_show_failures, *_WAREHOUSE_OPTIONS, "--check", "--output"),
    "freshness": (_check_freshness, *_WAREHOUSE_OPTIONS),
    "daily": (
        _run_daily,
        "--date",
        "--landing",
        *_WAREHOUSE_OPTIONS,
        *_SOURCE_OPTIONS,
        "--lookback-days",
        "--start-at",
        "--retry-wait",
    ),
    "backfill": (_backfill, "--landing", *_WAREHOUSE_OPTIONS, "--first", "--last"),
    "repair": (_repair, *_WAREHOUSE_OPTIONS),
    "compact": (_compact, *_WAREHOUSE_OPTIONS),
    "sketch": (_sketch, *_WAREHOUSE_OPTIONS),
    "import": (_import, "--warehouse", "--raw"),
    "archive": (_archive, *_WAREHOUSE_OPTIONS, "--horizon"),
    "erase": (_erase, "channel", *_WAREHOUSE_OPTIONS),
    "sql": (_run_sql, "statement", *_WAREHOUSE_OPTIONS, "--output"),
    "export": (_export, *_WAREHOUSE_OPTIONS),
    "report": (_run_report, "report", *_WAREHOUSE_OPTIONS, "--rosters", "--output"),
    "stream": (_run_stream, "stream", *_WAREHOUSE_OPTIONS, "--calls", "--every"),
    "train": (_train, "model", *_WAREHOUSE_OPTIONS, "--rosters"),
    "score": (_score, "model", *_WAREHOUSE_OPTIONS, "--rosters", "--output"),
    "query": (_run_query, "query", "--tables", "--output"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("viewledger").setLevel(logging.INFO)
    try:
        args.run(configure(spark or _get_spark_session()), args)
    except _HANDLED_ERRORS as exc:
        print(f"viewledger {args.command} failed: {exc}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="viewledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(
            run=handler, date=utc_now().date(), lookback_days=LOOKBACK_DAYS
        )
    return parser


def _get_spark_session() -> SparkSession:
    started_by_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    return (
        SparkSession.builder.getOrCreate()
        if started_by_spark_submit
        else create_local_session(os.cpu_count(), "4g")
    )


def _open_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.history, args.lookback_days)


def _open_existing_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    """Open a warehouse that must have marts; a mistyped path would otherwise read as empty and pass every check."""
    warehouse = _open_warehouse(spark, args)
    if not warehouse.fact.exists():
        raise FileNotFoundError(
            f"{args.warehouse} has no marts; run the model command first"
        )
    return warehouse


def _create_service(spark: SparkSession, args: Arguments) -> VideoService:
    if args.fetch or args.url:
        return LiveService(
            args.fetch or HttpFetcher(args.url), args.call_log, args.max_concurrency
        )
    return RecordedService.from_call_log(spark, args.call_log).on([args.date])


def _write_or_print(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _print_rows(df)


def _print_rows(df: DataFrame) -> None:
    for row in df.toLocalIterator():
        _print_json(row.asDict())


def _print_json(result: dict) -> None:
    print(json.dumps(result, default=str, ensure_ascii=False))

"""Staging: parse raw JSON payloads into typed rows, deduplicated by video and day."""

from datetime import datetime
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger import schemas
from viewledger.functions.parsing import (
    with_columns_evaluated_once,
    parse_date,
    parse_instant,
    parse_integer,
    parse_wall_clock,
    with_flat_json,
)
from viewledger.functions.times import time_literal
from viewledger.operators.snapshots import latest_per_key
from viewledger.schemas import COUNTERS, SNAPSHOT_KEY

# Deduplication keeps the latest load. A load can contain several extractions of a day, hence the tiebreakers.
LOAD_ORDER = ("ingested_at", "extracted_at", "source_file")

_SCALAR_FIELDS = {
    name: "string" for name in schemas.RECORD if name != "topic_categories"
}
_PARSERS = {
    **dict.fromkeys(COUNTERS, parse_integer),
    "snapshot_date": parse_date,
    "published_at": parse_wall_clock,
    "extracted_at": parse_instant,
}


def classify_raw(raw: DataFrame, topics: bool = True) -> DataFrame:
    """Parse every raw row into staging columns and add a rejection `reason`, which is null for valid rows.

    Missing fields are allowed and default to null, or 0 for counters. A row is rejected if a value is present
    but cannot be parsed as the expected integer, date or timestamp.

    If `topics` is false, the large `topic_categories` array is omitted. It never causes a rejection and
    breaks ties only after the counters, so no other column of a snapshot's metrics depends on it.
    """
    fields = _SCALAR_FIELDS | ({"topic_categories": "array<string>"} if topics else {})
    parsed = with_columns_evaluated_once(
        with_flat_json(raw, F.col("raw_payload"), fields, "record"), **_parsed_values()
    )
    return parsed.select(
        [
            column
            for name, column in _classification_columns().items()
            if topics or name != "topic_categories"
        ]
    )


# Cache these two sets of expressions: nearly every job uses them, and building them takes a thousand JVM calls.
@cache
def _parsed_values() -> dict[str, Column]:
    return {name: parse(F.col(f"record.{name}")) for name, parse in _PARSERS.items()}


@cache
def _classification_columns() -> dict[str, Column]:
    record = F.col("record")

    def has_parse_error(*names: str) -> Column:
        return reduce(
            Column.__or__,
            (record[name].isNotNull() & F.col(name).isNull() for name in names),
        )

    reason = (
        F.when(record.isNull(), "not_object")
        .when(has_parse_error(*COUNTERS), "bad_counter")
        .when(has_parse_error("snapshot_date"), "bad_date")
        .when(has_parse_error("published_at", "extracted_at"), "bad_time")
    )
    derived_cols = {
        "video_id": record["video_id"],
        "channel_id": record["channel_id"],
        "video_title": record["title"],
        "channel_title": record["channel_title"],
        "video_description": record["description"],
        "topic_categories": record["topic_categories"].try_cast("array<string>"),
        **{name: F.coalesce(name, F.lit(0)) for name in COUNTERS},
        "reason": reason,
    }
    output_cols = (*schemas.STAGING, "raw_payload", "reason")
    return {
        name: derived_cols[name].alias(name) if name in derived_cols else F.col(name)
        for name in output_cols
    }


def parse_raw_rows(
    raw: DataFrame, strict: bool = False, topics: bool = True
) -> DataFrame:
    """Return one typed row per valid raw row, including its lineage columns.

    Malformed rows are skipped (see `get_rejected_rows`). If `strict`, the first malformed row fails the job.
    """
    is_valid = F.col("reason").isNull()
    if strict:
        error_message = F.format_string(
            "Unreadable record in %s: %s", "source_file", "reason"
        )
        is_valid = F.when(is_valid, True).otherwise(F.raise_error(error_message))
    return classify_raw(raw, topics).where(is_valid).drop("raw_payload", "reason")


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that fail to parse, unchanged, each with its rejection reason."""
    return (
        classify_raw(raw, topics=False)
        .where(F.col("reason").isNotNull())
        .select(*schemas.REJECTS)
    )


def deduplicate_snapshots(typed: DataFrame, *partition_cols: str) -> DataFrame:
    """Keep the most recently ingested row for each video and day, which makes reloads idempotent.

    Null keys are grouped like any other value. Ties are broken on every column, so the result is deterministic.
    Input already partitioned by `partition_cols`, which the key must determine, is not shuffled again.
    """
    return latest_per_key(typed, [*partition_cols, *SNAPSHOT_KEY], LOAD_ORDER)


def snapshots_as_of_and_current(
    typed: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated snapshots as of just before `cutoff`, and now. A plan using both scans its input once."""
    flagged = typed.withColumn("later", F.col("ingested_at") >= time_literal(cutoff))
    versions = latest_per_key(flagged, [*SNAPSHOT_KEY, "later"], LOAD_ORDER).select(
        *schemas.SNAPSHOT, "later"
    )
    current = latest_per_key(versions, SNAPSHOT_KEY, ["later"])
    return versions.where(~F.col("later")).drop("later"), current.drop("later")


def build_staging(
    raw: DataFrame, strict: bool = False, topics: bool = True
) -> DataFrame:
    """Build the staging model by parsing and deduplicating raw rows."""
    return deduplicate_snapshots(parse_raw_rows(raw, strict, topics))


def snapshot_month() -> Column:
    return F.trunc("snapshot_date", "month")


def month_ends(staged: DataFrame) -> DataFrame:
    """Return each month's latest snapshot per video, channel, channel title and publication time.

    This subset, about 1/30 of the rows, gives the same dimensions as the full data and the same gains for later months.
    """
    snapshots = staged.select(*schemas.SNAPSHOT, snapshot_month().alias("month"))
    dimension_cols = ["video_id", "channel_id", "channel_title", "published_at"]
    return latest_per_key(snapshots, [*dimension_cols, "month"], ["snapshot_date"])

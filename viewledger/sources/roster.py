"""Rosters: hand-edited JSON documents that list the channels to extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.functions.parsing import with_nested_json
from viewledger.operators.snapshots import drop_null_rows
from viewledger.storage import Folder

ROSTER_ENTRY_SCHEMA = "struct<channel_id:string, name:string, topic:string>"
ROSTER_SCHEMA = "struct<channels:variant>"


def read_roster_files(spark: SparkSession, path: str) -> DataFrame:
    """Read rosters from a file, folder or glob into `config_path` and `body` columns."""
    matches = Folder(spark, path).matching("")
    files = spark.read.format("binaryFile").load(path) if matches else None
    if files is None or files.isEmpty():
        raise FileNotFoundError(f"There is no roster at {path}")
    return files.select(
        F.col("path").alias("config_path"),
        F.col("content").cast("string").alias("body"),
    )


def parse_roster_entries(files: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per roster entry, with any validation error that would fail its run in `problem`.

    A malformed document produces a single row whose problem is 'unreadable'. A roster without channels
    produces no rows, or one row containing only its path if `keep_empty` is set.
    """
    raw_channels = F.col("roster.channels")
    channels = raw_channels.try_cast(f"array<{ROSTER_ENTRY_SCHEMA}>")
    is_malformed = F.col("roster").isNull() | (
        raw_channels.isNotNull() & ~F.is_variant_null(raw_channels) & channels.isNull()
    )
    entries = with_nested_json(files, F.col("body"), ROSTER_SCHEMA, "roster").select(
        "config_path",
        is_malformed.alias("unreadable"),
        F.posexplode_outer(channels).alias("index", "entry"),
    )
    is_entry = F.col("index").isNotNull()
    problem = F.when(F.col("unreadable"), "unreadable").when(
        is_entry & F.col("entry.channel_id").isNull(), "missing_channel_id"
    )
    return entries.where(is_entry | F.col("unreadable") | keep_empty).select(
        "config_path",
        (F.col("index") + 1).alias("entry_no"),
        "entry.channel_id",
        F.when(is_entry, F.coalesce("entry.name", F.lit("Unknown"))).alias("name"),
        "entry.topic",
        problem.alias("problem"),
    )


def deduplicate_roster_channels(entries: DataFrame) -> DataFrame:
    """Return one row per channel, resolving conflicting entries with the minimum name and topic."""
    return (
        drop_null_rows(entries, "channel_id")
        .groupBy("channel_id")
        .agg(
            F.min("name").alias("name"),
            F.min("topic").alias("topic"),
            F.count("*").alias("roster_entries"),
        )
    )

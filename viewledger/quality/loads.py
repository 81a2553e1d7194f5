"""Raw table audits: load statistics, payload schema drift, restatements and late-arriving data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.functions.parsing import with_nested_json
from viewledger.models.staging import LOAD_ORDER
from viewledger.operators.joins import join_lookup
from viewledger.operators.snapshots import drop_null_rows, ordering_struct
from viewledger.schemas import COUNTERS, SNAPSHOT_KEY
from viewledger.storage import materialize


def load_summary(raw: DataFrame) -> DataFrame:
    """Count the files and rows in each load, and the files already ingested by an earlier load."""
    file_counts = raw.groupBy("execution_date", "ingested_at", "source_file").count()
    first_ingested_at = F.min("ingested_at").over(Window.partitionBy("source_file"))
    return (
        file_counts.withColumn("reloaded", F.col("ingested_at") > first_ingested_at)
        .groupBy("execution_date", "ingested_at")
        .agg(
            F.count("*").alias("files_loaded"),
            F.count_if("reloaded").alias("files_reloaded"),
            F.sum("count").alias("rows_loaded"),
            F.lit("SUCCESS").alias("status"),
        )
    )


def schema_drift(raw: DataFrame) -> DataFrame:
    """Report the daily frequency and first-seen date of each top-level payload field and JSON type."""
    variant_type = F.schema_of_variant("value")
    json_type = (
        F.when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )
    parsed = drop_null_rows(
        with_nested_json(raw, F.col("raw_payload"), "map<string, variant>", "fields"),
        "fields",
    )
    counts = materialize(
        parsed.select(
            "execution_date",
            F.posexplode_outer("fields").alias("index", "field_name", "value"),
        )
        .groupBy(
            "execution_date",
            "field_name",
            json_type.alias("json_type"),
            _is_first_payload_row().alias("opens"),
        )
        .count()
    )
    totals = counts.groupBy("execution_date").agg(
        F.sum(F.when(F.col("opens"), F.col("count"))).alias("payloads")
    )
    field_counts = counts.groupBy("execution_date", "field_name", "json_type").agg(
        F.sum("count").alias("record_count")
    )
    return drop_null_rows(
        join_lookup(field_counts, totals, ["execution_date"]), "field_name"
    ).select(
        *field_counts.columns,
        (F.col("record_count") / F.col("payloads")).alias("record_share"),
        F.min("execution_date")
        .over(Window.partitionBy("field_name", "json_type"))
        .alias("first_seen_date"),
    )


def restatements(typed: DataFrame) -> DataFrame:
    """Find snapshots whose duplicates have conflicting counters, and report the record that staging keeps."""
    # Count loads with dense_rank: a second distinct count would triple the rows and add a shuffle.
    load_rank = F.dense_rank().over(
        Window.partitionBy(*SNAPSHOT_KEY).orderBy(F.asc_nulls_last("ingested_at"))
    )
    return (
        _snapshot_versions(typed, "ingested_at")
        .withColumn(
            "load",
            F.when(F.col("ingested_at").isNotNull(), load_rank)
            .otherwise(0)
            .cast("bigint"),
        )
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.count_distinct(*COUNTERS).alias("versions"),
            F.max("load").alias("loads"),
            F.min("view_count").alias("min_views"),
            F.max("view_count").alias("max_views"),
            F.max("best")["view_count"].alias("kept_views"),
            F.max("best")["source_file"].alias("kept_source_file"),
        )
        .where(F.col("versions") > 1)
    )


def late_arrivals(typed: DataFrame) -> DataFrame:
    """Profile the days between a snapshot's date and the arrival of its final counters, to size the lookback.

    Reloading identical counters does not count as a late arrival.
    """
    snapshots = (
        _snapshot_versions(typed)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.max_by("first_ingested_at", "best").alias("settled_at"),
            F.min("first_ingested_at").alias("seen_at"),
        )
    )
    profile = snapshots.groupBy(
        F.datediff(F.to_date("settled_at"), "snapshot_date").alias("days_late")
    ).agg(
        F.count("*").alias("snapshots"),
        F.count_if(F.col("seen_at") < F.col("settled_at")).alias("restated"),
    )
    # Unpartitioned windows are safe here: there is only one row per days_late value.
    running = Window.orderBy("days_late")
    overall = running.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return profile.withColumn(
        "cumulative_share",
        F.sum("snapshots").over(running) / F.sum("snapshots").over(overall),
    )


def _snapshot_versions(typed: DataFrame, *extra_keys: str) -> DataFrame:
    """Group by snapshot key, counters and `extra_keys`; `best` holds the top record by staging precedence."""
    return (
        drop_null_rows(typed, *SNAPSHOT_KEY)
        .groupBy(*SNAPSHOT_KEY, *COUNTERS, *extra_keys)
        .agg(
            F.count("*").alias("copies"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max(ordering_struct(typed.columns, LOAD_ORDER)).alias("best"),
        )
    )


def _is_first_payload_row() -> Column:
    """Flag exactly one exploded row per payload, even if the payload is an empty object."""
    return F.coalesce("index", F.lit(0)) == 0

"""Merge and upsert operators. Key matching is null-safe, so merges are idempotent."""

import re
from collections.abc import Collection, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.operators.joins import null_safe_key
from viewledger.operators.snapshots import max_value_subquery
from viewledger.storage import SLICE_COLUMN, Table

LOOKBACK_DAYS = 2

_DUPLICATE_KEY_MESSAGE = "The source of a merge repeats the key "


class DuplicateKeyError(ValueError):
    """Raised when a merge source contains duplicate keys, which would make the result ambiguous."""


def filter_lookback_window(
    source: DataFrame,
    target: DataFrame,
    date_col: str = "snapshot_date",
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Keep rows on or after the target's latest date minus `lookback_days`, or all rows if the target has no dates."""
    start_date = F.date_sub(max_value_subquery(target, date_col), lookback_days)
    return source.where(start_date.isNull() | (F.col(date_col) >= start_date))


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    output_table: Table | None = None,
) -> DataFrame:
    """Return the target with matching rows updated and new rows inserted. No rows are deleted.

    Duplicate keys in the source fail the job. A single shuffle handles the duplicate check and key matching, and also
    repartitions the rows for writing to `output_table`, if given.
    """
    combined = target.withColumn("_new", F.lit(0)).unionByName(
        source.withColumn("_new", F.lit(1))
    )
    combined, window_keys = (
        (combined, keys)
        if output_table is None
        else (output_table.slice(combined, keys), [*keys, SLICE_COLUMN])
    )
    with_source_count = combined.withColumn(
        "_copies", F.sum("_new").over(Window.partitionBy(*window_keys))
    )
    duplicate_error = F.raise_error(
        F.concat(
            F.lit(_DUPLICATE_KEY_MESSAGE),
            F.to_json(F.struct(*keys), {"ignoreNullFields": "false"}),
        )
    )
    should_keep = F.when(F.col("_copies") > 1, duplicate_error).otherwise(
        F.col("_new") == F.col("_copies")
    )
    return with_source_count.where(should_keep).drop("_new", "_copies", SLICE_COLUMN)


def compare_rows(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each `after` row with its previous values in the struct `old` and a `change_type`.

    The change type is 'inserted', 'updated' or 'unchanged'. Only the columns of `after` are compared.
    """
    values = F.struct(*(name for name in after.columns if name not in keys))
    previous = before.select(null_safe_key(keys).alias("_key"), values.alias("old"))
    change_type = (
        F.when(F.col("_key").isNull(), "inserted")
        .when(values == F.col("old"), "unchanged")
        .otherwise("updated")
    )
    joined = after.join(previous, null_safe_key(keys) == F.col("_key"), "left")
    return joined.select(*after.columns, "old", change_type.alias("change_type"))


def null_safe_isin(column: str, values: Collection) -> Column:
    """Build a partition filter that, unlike `isin`, matches null when `values` contains None."""
    matches_non_null = F.col(column).isin(
        [value for value in values if value is not None]
    )
    return (
        matches_non_null | F.col(column).isNull()
        if None in values
        else matches_non_null
    )


def collect_partition_values(df: DataFrame, column: str) -> list:
    """Collect the distinct partition values to the driver. They are dates or buckets, so cardinality is low."""
    return [row[0] for row in df.select(column).distinct().collect()]


def upsert(table: Table, source: DataFrame, keys: Sequence[str]) -> list:
    """Upsert rows into a table, rewriting only the affected partitions, and return their partition values.

    The keys must determine the table's partition column. That column of the source is scanned three times.
    """
    (partition_col,) = table.partition_by
    affected_partitions = collect_partition_values(source, partition_col)
    if affected_partitions:
        upsert_partitions(
            table, source, keys, null_safe_isin(partition_col, affected_partitions)
        )
    return affected_partitions


def upsert_partitions(
    table: Table, source: DataFrame, keys: Sequence[str], partition_filter: Column
) -> None:
    """Upsert the source rows matching `partition_filter` in one write. A rejected merge leaves the table unchanged."""
    merged = merge_rows(
        table.read().where(partition_filter),
        source.where(partition_filter).select(*table.columns),
        keys,
        table,
    )
    try:
        table.replace_partitions(merged, dealt=True)
    except (PySparkException, Py4JJavaError) as exc:
        if error_match := re.search(f"{_DUPLICATE_KEY_MESSAGE}.*}}", str(exc)):
            raise DuplicateKeyError(error_match[0]) from None
        raise

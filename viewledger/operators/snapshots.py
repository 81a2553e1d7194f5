"""Operators on periodic snapshots: one row per entity and date."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from viewledger.functions.measures import non_negative_delta


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the highest row by `order_cols`, then by the remaining columns. Nulls sort lowest.

    Map-side aggregation emits one row per key per task, so skewed keys are not a bottleneck. All columns,
    including the keys, come from the aggregated struct, so filter and projection pushdown cannot change the
    shuffle. A plan that uses the result several times therefore scans its input only once.
    """
    latest_row = F.max(ordering_struct(df.columns, order_cols)).alias("winner")
    return aggregate_by_key(df, keys, latest_row).select(
        *(f"winner.{name}" for name in df.columns)
    )


def aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    date_col: str = "snapshot_date",
) -> DataFrame:
    """Aggregate by `keys`. If they include `date_col`, an entity's rows for the same month stay adjacent.

    Snapshots repeat most of their text from day to day, so this improves shuffle and file compression.
    """
    group_exprs = {name: F.col(name) for name in keys if name != date_col}
    if date_col in keys:
        # Hashing ignores nulls, so an array of nulls distinguishes days without changing their shuffle partition.
        group_exprs |= {
            "_month": F.trunc(date_col, "month"),
            "_days": F.array_repeat(F.lit(None).cast("byte"), F.day(date_col)),
        }
    # The aggregate sorts by its keys. Using their hash as the sort prefix avoids most full row comparisons.
    group_exprs = {"_hash": F.xxhash64(*group_exprs.values()), **group_exprs}
    aggregated = df.groupBy(
        *(expr.alias(name) for name, expr in group_exprs.items())
    ).agg(*aggregates)
    if date_col in keys:
        aggregated = aggregated.withColumn(
            date_col, F.date_add("_month", F.size("_days") - 1)
        )
    return aggregated.drop("_hash", "_month", "_days")


def ordering_struct(columns: Sequence[str], order_cols: Sequence[str]) -> Column:
    """Pack all columns into a struct that sorts by `order_cols` first."""
    return F.struct(*order_cols, *(name for name in columns if name not in order_cols))


def history_window(key: str, date_col: str) -> WindowSpec:
    """Return a window over an entity's snapshots in date order, nulls last. The number of dates bounds its size."""
    return Window.partitionBy(key).orderBy(F.col(date_col).asc_nulls_last())


def day_range_window(
    key: str, date_col: str, start_offset: int, end_offset: int
) -> WindowSpec:
    """Return a window over an entity's snapshots between two calendar-day offsets from the current row, inclusive."""
    return (
        Window.partitionBy(key)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(start_offset, end_offset)
    )


def with_previous(
    df: DataFrame, key: str, date_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add `previous_<column>` from the entity's previous snapshot, regardless of the gap between dates."""
    window = history_window(key, date_col)
    return df.withColumns(
        {f"previous_{name}": F.lag(name).over(window) for name in columns}
    )


def with_gains(df: DataFrame, gains: Mapping[str, str]) -> DataFrame:
    """Add each named gain as the non-negative delta of its counter from the `with_previous` value."""
    return df.withColumns(
        {
            gain: non_negative_delta(F.col(counter), F.col(f"previous_{counter}"))
            for gain, counter in gains.items()
        }
    )


def max_value_subquery(df: DataFrame, column: str = "snapshot_date") -> Column:
    """Return a column's maximum value as a scalar subquery."""
    return df.agg(F.max(column)).scalar()


def filter_latest_date(df: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Keep the rows for the latest date. On a date-partitioned table, this reads one partition."""
    return df.where(F.col(date_col) == max_value_subquery(df, date_col))


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.where(
        reduce(Column.__and__, (F.col(name).isNotNull() for name in columns))
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, batches)

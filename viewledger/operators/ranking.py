"""Exact ranks, running totals and quantiles for groups too large for one task.

A plain window sorts a whole group in one task. These operators instead split each group into range buckets
by value and sum each bucket, so only the subtotals are shuffled to a single task.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.operators.joins import join_lookup

# Buckets are log-scaled: 1,024 steps wide near zero and about 0.1% of the value at large magnitudes.
# At most about 61,000 buckets cover all 64-bit integers, without sampling the data.
_SLICE_WIDTH = 1024


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top k rows per group with their row number. Spark limits each map task to k rows per group."""
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the most frequent non-null value from pre-aggregated counts, breaking ties by the smallest value."""
    sort_key = F.struct(
        (-F.col(count_col)).alias("rarity"), F.col(value_col).alias("value")
    )
    return F.min(F.when(F.col(value_col).isNotNull(), sort_key))["value"]


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
    step: float = 1,
) -> DataFrame:
    """For each of `sum_cols`, add `<column>_before`, the sum over the group's preceding rows, and `<column>_total`.

    `order_cols` must uniquely identify a row within its group, so aggregate ties into one row first. The first
    ordering column must be numeric and non-null, and `step` is the smallest difference between its values.
    """
    steps = F.col(order_cols[0]).cast("double") / step
    log_scaled = F.signum(steps) * F.log1p(F.abs(steps) / math.pow(_SLICE_WIDTH, 2))
    bucketed = df.withColumn("_slice", F.floor(log_scaled * _SLICE_WIDTH))

    bucket_window = Window.partitionBy(*group_cols).orderBy("_slice")
    preceding_buckets = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_offsets = (
        bucketed.groupBy(*group_cols, "_slice")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *group_cols,
            "_slice",
            *(
                F.coalesce(F.sum(name).over(preceding_buckets), F.lit(0)).alias(name)
                for name in sum_cols
            ),
            *(
                F.sum(name).over(all_buckets).alias(f"{name}_total")
                for name in sum_cols
            ),
        )
    )

    # A bucket's offset row has a null sort key, so it sorts first and seeds the sum with the preceding buckets' total.
    preceding_rows = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = {f"{name}_before": F.sum(name).over(preceding_rows) for name in sum_cols}
    totals |= {
        f"{name}_total": F.max(f"{name}_total").over(preceding_rows)
        for name in sum_cols
    }
    return (
        bucketed.unionByName(bucket_offsets, allowMissingColumns=True)
        .withColumns(totals)
        .where(F.col(order_cols[0]).isNotNull())
        .drop("_slice")
    )


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and value, with its row count in `rows`."""
    return df.groupBy(*group_cols, value_col).agg(F.count("*").alias("rows"))


def compute_rank_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str, step: float = 1
) -> DataFrame:
    """Per group and value, count rows with a lower value (`below`), a higher value (`above`) and in total (`peers`)."""
    return running_totals(
        value_counts(df, group_cols, value_col), group_cols, [value_col], ["rows"], step
    ).select(
        *group_cols,
        value_col,
        F.col("rows_before").alias("below"),
        (F.col("rows_total") - F.col("rows_before") - F.col("rows")).alias("above"),
        F.col("rows_total").alias("peers"),
    )


def with_rank_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Join each row to the `compute_rank_counts` result for its group and value."""
    return join_lookup(
        df,
        compute_rank_counts(df, group_cols, value_col),
        [*group_cols, value_col],
        "inner",
    )


def with_rank(
    df: DataFrame, group_cols: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Rank each group's rows by descending value; ties share a rank."""
    return with_rank_counts(df, group_cols, value_col).select(
        *df.columns, (F.col("above") + 1).alias(rank_col)
    )


def exact_quantiles(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute interpolated quantiles per group from `value_counts`, without holding a whole group in memory."""

    def value_at(position: Column) -> Column:
        return F.max(
            F.when(F.col("rows_before") <= position, F.col(value_col).cast("double"))
        )

    def interpolate_quantile(fraction: float) -> Column:
        position = (F.col("rows_total") - 1) * fraction
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    ranked = running_totals(counts, group_cols, [value_col], ["rows"])
    return ranked.groupBy(*group_cols).agg(
        *(interpolate_quantile(q).alias(name) for name, q in quantiles.items())
    )

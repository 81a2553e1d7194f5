"""Data quality checks on the marts. Each returns the failing rows, so an empty result means it passed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.operators.joins import join_lookup
from viewledger.operators.snapshots import drop_null_rows, union_batches
from viewledger.storage import materialize

REQUIRED_KEYS = ("performance_pk", "video_id", "channel_id", "snapshot_date")

_UNIQUE_CHECK_NAME = "unique_performance_pk"


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the values of `column` that occur more than once. Nulls are handled by `find_null_values`."""
    counts = (
        drop_null_rows(df, column)
        .groupBy(F.col(column).alias("key_value"))
        .agg(F.count("*").alias("occurrences"))
    )
    return counts.where(F.col("occurrences") > 1).select(
        F.lit(column).alias("column_name"), "*"
    )


def find_null_values(
    df: DataFrame, columns: Sequence[str] = REQUIRED_KEYS
) -> DataFrame:
    """Return one row for each null value in `columns`."""
    null_columns = F.array_compact(
        F.array(*(F.when(F.col(name).isNull(), name) for name in columns))
    )
    return df.select(F.explode(null_columns).alias("column_name"), *columns)


def find_orphan_rows(
    child_df: DataFrame, column: str, parent_df: DataFrame
) -> DataFrame:
    """Return the child rows whose foreign key `column` is not null and has no match in the parent."""
    orphans = join_lookup(
        drop_null_rows(child_df, column),
        parent_df.select(column).distinct(),
        [column],
        "left_anti",
    )
    return orphans.select(F.lit(column).alias("column_name"), *child_df.columns)


def _has_negative_views() -> Column:
    return (F.col("cumulative_views") < 0) | (F.col("daily_views") < 0)


def _is_after(today: date) -> Column:
    return F.col("snapshot_date") > F.lit(today)


def find_negative_views(fact_df: DataFrame) -> DataFrame:
    """Return the rows with negative cumulative or daily views."""
    return fact_df.where(_has_negative_views()).select(
        "performance_pk", "video_id", "snapshot_date", "cumulative_views", "daily_views"
    )


def find_future_snapshots(fact_df: DataFrame, today: date) -> DataFrame:
    """Return the rows dated after `today`. Null dates are handled by `find_null_values`."""
    return fact_df.where(_is_after(today)).select(
        "performance_pk", "video_id", "snapshot_date"
    )


def _row_rules(today: date) -> dict[str, Column]:
    rules = {f"not_null_{name}": F.col(name).isNull() for name in REQUIRED_KEYS}
    return rules | {
        "non_negative_views": _has_negative_views(),
        "snapshot_date_not_future": _is_after(today),
    }


def _encode_key(key: Column) -> Column:
    """Encode a string key as binary without collisions, packing lowercase hex MD5 digests to half their length."""
    as_digest = F.concat(F.lit(b"d"), F.unhex(key))
    as_text = F.concat(F.lit(b"t"), key.cast("binary"))
    return F.when(key.rlike(r"\A[0-9a-f]{32}\z"), as_digest).otherwise(as_text)


def quality_gate(
    fact_df: DataFrame, videos: DataFrame, channels: DataFrame, today: date
) -> DataFrame:
    """Return `check_name`, `failures` and `passed` for all nine checks, even if the fact table is empty.

    The fact table is scanned once. Each row emits its three keys and any rule violations, and a single shuffle
    aggregates them together with the dimension keys.
    """
    rules = _row_rules(today)
    key_checks = {
        _UNIQUE_CHECK_NAME: "performance_pk",
        "relationships_video_id": "video_id",
        "relationships_channel_id": "channel_id",
    }

    def build_entry(check_name: str, key: Column, row_count: int = 1) -> Column:
        key = _encode_key(key.cast("string"))
        return F.struct(
            F.lit(check_name).alias("check"),
            key.alias("key"),
            F.lit(row_count).alias("rows"),
        )

    entries = [
        F.when(F.col(key).isNotNull(), build_entry(check_name, F.col(key)))
        for check_name, key in key_checks.items()
    ]
    entries += [
        F.when(is_violated, build_entry(check_name, F.lit(None)))
        for check_name, is_violated in rules.items()
    ]
    dimension_entries = (
        dimension.select(
            F.inline(
                F.array(build_entry(f"relationships_{key}", F.col(key), row_count=0))
            )
        )
        for key, dimension in (("video_id", videos), ("channel_id", channels))
    )
    has_parent = F.min("rows") == 0
    failure_count = F.when(
        F.col("check") == _UNIQUE_CHECK_NAME, (F.sum("rows") > 1).cast("bigint")
    ).when(~has_parent, F.sum("rows"))
    check_names = [*key_checks, *rules]
    return (
        union_batches(
            fact_df.select(F.inline(F.array_compact(F.array(*entries)))),
            *dimension_entries,
        )
        .groupBy("check", "key")
        .agg(failure_count.alias("failures"))
        .agg(
            *(
                F.zeroifnull(
                    F.sum(F.when(F.col("check") == name, F.col("failures")))
                ).alias(name)
                for name in check_names
            )
        )
        .unpivot([], check_names, "check_name", "failures")
        .withColumn("passed", F.col("failures") == 0)
    )


def find_failing_rows(
    fact_df: DataFrame, videos: DataFrame, channels: DataFrame, today: date
) -> DataFrame:
    """Return each fact row once per failed check, with its `check_name`. All rows sharing a duplicate key fail.

    The failing keys are materialized first so Spark knows their size and, if small, avoids shuffling the fact table.
    """
    violated_rules = F.array_compact(
        F.array(*(F.when(rule, name) for name, rule in _row_rules(today).items()))
    )
    duplicate_keys = find_duplicate_values(fact_df, "performance_pk").select(
        F.col("key_value").alias("performance_pk")
    )
    failing_keys = {
        _UNIQUE_CHECK_NAME: duplicate_keys,
        "relationships_video_id": find_orphan_rows(
            fact_df.select("video_id").distinct(), "video_id", videos
        ),
        "relationships_channel_id": find_orphan_rows(
            fact_df.select("channel_id").distinct(), "channel_id", channels
        ),
    }
    materialized_keys = {
        name: materialize(keys.drop("column_name"))
        for name, keys in failing_keys.items()
    }
    failing_rows = {
        name: join_lookup(fact_df, keys, keys.columns, "left_semi")
        for name, keys in materialized_keys.items()
    }
    return union_batches(
        fact_df.select(F.explode(violated_rules).alias("check_name"), *fact_df.columns),
        *(
            df.select(F.lit(name).alias("check_name"), *fact_df.columns)
            for name, df in failing_rows.items()
        ),
    )

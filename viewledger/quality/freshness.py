"""Source freshness checks, based on the time since the latest load."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.functions.times import (
    MICROS_PER_HOUR,
    epoch_micros,
    floor_div,
    hours_between,
    time_literal,
)

WARN_AFTER_HOURS = 24
ERROR_AFTER_HOURS = 48


def freshness_status(
    age_hours: Column,
    warn_after: float = WARN_AFTER_HOURS,
    error_after: float = ERROR_AFTER_HOURS,
) -> Column:
    """Return 'pass' if age <= `warn_after`, 'warn' if age <= `error_after`, else 'error' (including a null age)."""
    return (
        F.when(age_hours <= warn_after, "pass")
        .when(age_hours <= error_after, "warn")
        .otherwise("error")
    )


def source_freshness(raw_df: DataFrame, now: datetime) -> DataFrame:
    """Return a single row with the freshness of the raw table as of `now`."""
    return hourly_freshness(raw_df, now, now)


def hourly_freshness(
    raw_df: DataFrame, start_time: datetime, end_time: datetime
) -> DataFrame:
    """Return the raw table's point-in-time freshness at hourly intervals from `start_time` through `end_time`.

    Loads are first aggregated to one timestamp per hour, so the ordered window holds only the requested hours.
    """
    start_col = time_literal(start_time)
    hour_offset = -floor_div(
        epoch_micros(start_col) - epoch_micros(F.col("ingested_at")), MICROS_PER_HOUR
    )
    hourly_loads = (
        raw_df.where(F.col("ingested_at") <= time_literal(end_time))
        .groupBy(F.greatest(hour_offset, F.lit(0)).alias("hour"))
        .agg(F.max("ingested_at").alias("loaded_at"))
    )
    hour_spine = raw_df.sparkSession.range(
        (end_time - start_time) // timedelta(hours=1) + 1, numPartitions=1
    ).toDF("hour")
    checks = hour_spine.join(hourly_loads, "hour", "left").select(
        (start_col + F.col("hour") * F.lit(timedelta(hours=1))).alias("checked_at"),
        F.max("loaded_at").over(Window.orderBy("hour")).alias("newest_ingested_at"),
    )
    checks_with_age = checks.withColumn(
        "age_hours", hours_between(F.col("newest_ingested_at"), F.col("checked_at"))
    )
    return checks_with_age.withColumn("status", freshness_status(F.col("age_hours")))

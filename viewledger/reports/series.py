"""Per-video time series reports. All of them reuse the shuffle required to compute the daily gains."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.functions.measures import array_median
from viewledger.models.metrics import (
    age_days,
    filter_valid_snapshot_keys,
    gap_days,
    filter_one_day_gains,
    with_one_day_gain,
)
from viewledger.operators.snapshots import (
    drop_null_rows,
    history_window,
    day_range_window,
)

HALF_LIFE_DAYS = 7

SPIKE_BASELINE_DAYS = 14
SPIKE_MIN_BASELINE_DAYS = 5
SPIKE_MIN_VIEWS = 100
SPIKE_FACTOR = 5

DECAY_AGES = (2, 90)
DECAY_MIN_POINTS = 5


def gap_filled_daily_views(metrics: DataFrame) -> DataFrame:
    """Fill gaps in each video's daily series by spreading views evenly, with any remainder on the latest days."""
    span_days = F.coalesce(gap_days(), F.lit(1))
    exploded = filter_valid_snapshot_keys(metrics).select(
        "video_id",
        "snapshot_date",
        F.call_function("div", F.col("daily_views"), span_days).alias("even_share"),
        (F.col("daily_views") % span_days).alias("remainder"),
        F.explode(F.sequence(F.lit(0), span_days - 1)).alias("days_back"),
    )
    return exploded.select(
        "video_id",
        F.date_sub("snapshot_date", "days_back").alias("calendar_date"),
        (F.col("days_back") == 0).alias("is_observed"),
        (
            F.col("even_share") + (F.col("days_back") < F.col("remainder")).cast("int")
        ).alias("filled_views"),
    )


def smoothed_view_velocity(
    metrics: DataFrame, half_life: int = HALF_LIFE_DAYS
) -> DataFrame:
    """Compute an exponentially weighted moving average (EWMA) of views per day, allowing for irregular intervals.

    The recurrence runs over each video's full series, which is bounded at one element per date.
    """

    def append_ewma(acc: Column, step: Column) -> Column:
        rate = step["rate"]
        decay = F.pow(0.5, step["gap_days"] / half_life)
        previous = F.coalesce(F.try_element_at(acc, F.lit(-1)), rate)
        ewma = decay * previous + (1 - decay) * rate
        # A weighted mean lies between its inputs, so clamping only corrects floating-point error.
        return F.array_append(
            acc,
            F.greatest(
                F.least(previous, rate), F.least(F.greatest(previous, rate), ewma)
            ),
        )

    intervals = drop_null_rows(
        filter_valid_snapshot_keys(metrics).withColumn("gap_days", gap_days()),
        "gap_days",
    )
    step = F.struct(
        "snapshot_date",
        "gap_days",
        (F.col("daily_views") / F.col("gap_days")).alias("rate"),
    )
    series = intervals.groupBy("video_id").agg(
        F.sort_array(F.collect_list(step)).alias("steps")
    )
    smoothed_views = F.aggregate(
        "steps", F.array().cast("array<double>"), append_ewma
    ).alias("smoothed_views")
    return series.select(
        "video_id", F.inline(F.arrays_zip("steps", smoothed_views))
    ).select("video_id", "steps.snapshot_date", "steps.gap_days", "smoothed_views")


def view_spikes(metrics: DataFrame) -> DataFrame:
    """Find days on which a video's daily views exceed `SPIKE_FACTOR` times its median over the prior two weeks."""
    baseline_window = day_range_window(
        "video_id", "snapshot_date", -SPIKE_BASELINE_DAYS, -1
    )
    return (
        filter_one_day_gains(metrics)
        .withColumn("baseline", F.collect_list("gain").over(baseline_window))
        .select(
            "video_id",
            "snapshot_date",
            "channel_id",
            "daily_views",
            F.size("baseline").alias("baseline_days"),
            array_median(F.col("baseline")).alias("baseline_median"),
        )
        .where(
            (F.col("daily_views") >= SPIKE_MIN_VIEWS)
            & (F.col("baseline_days") >= SPIKE_MIN_BASELINE_DAYS)
            & (F.col("daily_views") > SPIKE_FACTOR * F.col("baseline_median"))
        )
    )


def retitle_impact(metrics: DataFrame) -> DataFrame:
    """Compare a video's mean daily views in the week before and the week after each title change."""
    title = F.when(F.col("channel_id").isNotNull(), F.col("video_title"))
    preceding_window = history_window("video_id", "snapshot_date").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def build_gain_stats(
        suffix: str, start_offset: int, end_offset: int
    ) -> list[Column]:
        window = day_range_window("video_id", "snapshot_date", start_offset, end_offset)
        return [
            F.count("gain").over(window).cast("int").alias(f"days_{suffix}"),
            F.avg("gain").over(window).alias(f"mean_{suffix}"),
        ]

    return (
        with_one_day_gain(metrics)
        .select(
            "video_id",
            F.col("snapshot_date").alias("change_date"),
            F.last(title, ignorenulls=True).over(preceding_window).alias("old_title"),
            title.alias("new_title"),
            *build_gain_stats("before", -7, -1),
            *build_gain_stats("after", 1, 7),
        )
        .where(F.col("old_title") != F.col("new_title"))
        .withColumn("lift", F.try_divide("mean_after", "mean_before"))
    )


def view_decay_fit(metrics: DataFrame) -> DataFrame:
    """Fit gain = initial_views * age ** -decay per video by log-log least squares, for ages within `DECAY_AGES`."""
    points = filter_one_day_gains(metrics).withColumn("age", age_days())
    log_gain, log_age = F.log("gain"), F.log("age")
    return (
        points.where((F.col("gain") > 0) & F.col("age").between(*DECAY_AGES))
        .groupBy("video_id")
        .agg(
            F.count("*").alias("points"),
            F.exp(F.regr_intercept(log_gain, log_age)).alias("initial_views"),
            (-F.regr_slope(log_gain, log_age)).alias("decay"),
            F.regr_r2(log_gain, log_age).alias("r_squared"),
            ((F.min("age") < F.max("age")) & (F.min("gain") < F.max("gain"))).alias(
                "varies"
            ),
        )
        .where((F.col("points") >= DECAY_MIN_POINTS) & F.col("varies"))
        .drop("varies")
    )

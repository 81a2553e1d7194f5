"""Approximate aggregations using mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.functions.parsing import with_flat_json
from viewledger.models.metrics import filter_fully_keyed, filter_valid_snapshot_keys
from viewledger.operators.snapshots import day_range_window

# 2 ** 14 registers give a standard error of 0.8% in at most 16 kB. Estimates are nearly exact at low cardinality.
HLL_LOG_REGISTERS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50_views": 0.5, "p90_views": 0.9, "p99_views": 0.99}

# This many counters keep the estimation error below 0.03% of all rows, so a 0.45% threshold
# includes every channel above 0.5% and none below 0.4%.
HEAVY_HITTER_COUNTERS = 10_000
HEAVY_HITTER_SHARE = 0.0045
_SKETCH_FAN_IN = 256


def daily_activity_sketches(metrics: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the videos that gained views, per channel and day."""
    # Hash the ids because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("video_id"), HLL_LOG_REGISTERS)
    active_videos = filter_fully_keyed(metrics).where(F.col("daily_views") > 0)
    return active_videos.groupBy("channel_id", "snapshot_date").agg(
        sketch.alias("active_videos")
    )


def weekly_active_videos(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct videos that gained views in each trailing week, per channel and overall (null channel)."""
    overall = sketches.groupBy("snapshot_date").agg(
        F.hll_union_agg("active_videos").alias("active_videos")
    )
    weekly_sketch = F.hll_union_agg("active_videos").over(
        day_range_window("channel_id", "snapshot_date", -6, 0)
    )
    return sketches.unionByName(overall, allowMissingColumns=True).select(
        "channel_id",
        "snapshot_date",
        F.hll_sketch_estimate(weekly_sketch).alias("active_videos_7d"),
    )


def daily_view_quantiles(metrics: DataFrame) -> DataFrame:
    """Estimate quantiles of the views gained per video, by day and overall (null date)."""
    estimates = F.percentile_approx(
        "daily_views", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_valid_snapshot_keys(metrics)
        .rollup("snapshot_date")
        .agg(
            F.count("*").alias("row_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("daily_views").alias("max_views"),
        )
    )


def heavy_channels(raw: DataFrame) -> DataFrame:
    """Find channels with about 0.5% or more of the raw rows, in a single pass with fixed memory.

    Each task builds one frequent-items sketch. A two-level tree aggregation merges them so that no single task
    receives every sketch. The final level groups by a constant key, because merging zero sketches fails.
    """
    records = with_flat_json(
        raw, F.col("raw_payload"), {"channel_id": "string"}, "record"
    )
    max_items_tracked = F.lit(HEAVY_HITTER_COUNTERS)
    top_k = F.lit(int(1 / HEAVY_HITTER_SHARE) + 10)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("record.channel_id"), max_items_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    return (
        records.withColumn("branch", F.spark_partition_id() % _SKETCH_FAN_IN)
        .groupBy("branch")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(
            F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)),
            "total_rows",
        )
        .where(
            F.col("item").isNotNull()
            & (F.col("count") >= F.col("total_rows") * HEAVY_HITTER_SHARE)
        )
        .toDF("channel_id", "estimated_rows", "total_rows")
    )

"""Score videos for purchased or artificial views.

A burst of views is not suspicious on its own, since videos can go viral. Two signals indicate an artificial
burst: the extra views bring no likes or comments, and the service later purges them from the view count. No
labels are available, so each video's own history provides the baseline, and the two signals are summed as
log odds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.functions.measures import clamp, array_median
from viewledger.models.metrics import (
    daily_metrics,
    filter_valid_snapshot_keys,
    gap_days,
    is_trusted,
)
from viewledger.operators.snapshots import day_range_window

# A burst must exceed the rolling median of daily views (7 days either side) by this factor and by this many views.
BURST_FACTOR = 3
BURST_MIN_VIEWS = 100
PURGE_DAYS = 14

# Log odds that a burst is artificial: the prior, the maximum absolute contribution of the engagement
# signal, and the contribution when all of the burst's excess views are purged.
PRIOR_ODDS = -3.0
RESPONSE_ODDS = 6.0
PURGE_ODDS = 4.0


def detect_bursts(staged: DataFrame) -> DataFrame:
    """Return each trusted snapshot with its `excess_views` and the `probability` that they are artificial.

    Both are 0 outside a burst. Hidden counters and backfills are filtered out first, because they also appear
    as a spike and a drop.
    """
    views_per_day = F.when(
        F.col("view_count") >= F.col("previous_view_count"),
        F.col("daily_views") / gap_days(),
    )
    view_decrease = F.greatest(
        F.col("previous_view_count") - F.col("view_count"), F.lit(0)
    )
    daily_df = daily_metrics(
        filter_valid_snapshot_keys(staged).where(is_trusted())
    ).withColumns(
        {
            "around": F.collect_list(views_per_day).over(
                day_range_window("video_id", "snapshot_date", -7, 7)
            ),
            "later_falls": F.sum(view_decrease).over(
                day_range_window("video_id", "snapshot_date", 1, PURGE_DAYS)
            ),
        }
    )
    baseline = F.col("usual_views")
    views = F.col("daily_views")
    is_burst = (views > BURST_FACTOR * baseline) & (views - baseline >= BURST_MIN_VIEWS)
    burst_metrics_df = (
        daily_df.withColumn(
            "usual_views",
            F.greatest(array_median(F.col("around")), F.lit(0.5)) * gap_days(),
        )
        .withColumn("excess_views", F.when(is_burst, views - baseline).otherwise(0.0))
        .withColumn(
            "purged_views", F.least("excess_views", F.coalesce("later_falls", F.lit(0)))
        )
    )
    log_odds = (
        PRIOR_ODDS
        + _low_engagement_log_ratio()
        + PURGE_ODDS * F.col("purged_views") / F.col("excess_views")
    )
    return burst_metrics_df.select(
        "video_id",
        "channel_id",
        "snapshot_date",
        "excess_views",
        "purged_views",
        F.when(is_burst, 1 / (1 + F.exp(-log_odds)))
        .otherwise(0.0)
        .alias("probability"),
    )


def inflation_scores(staged: DataFrame) -> DataFrame:
    """Return one row per video with its `score` (highest burst probability, from 0 to 1) and supporting metrics."""
    is_suspect = F.col("probability") >= 0.5

    def sum_suspect_views(views_col: str) -> Column:
        return F.round(F.sum(F.when(is_suspect, F.col(views_col)).otherwise(0.0))).cast(
            "bigint"
        )

    return (
        detect_bursts(staged)
        .groupBy("video_id")
        .agg(
            F.max_by("channel_id", "snapshot_date").alias("channel_id"),
            F.count_if(F.col("excess_views") > 0).alias("bursts"),
            F.count_if(is_suspect).alias("suspect_bursts"),
            F.min(F.when(is_suspect, F.col("snapshot_date"))).alias(
                "first_suspect_date"
            ),
            sum_suspect_views("excess_views").alias("suspect_views"),
            sum_suspect_views("purged_views").alias("purged_views"),
            F.max("probability").alias("score"),
            F.bool_or(is_suspect).alias("is_suspect"),
        )
    )


def _low_engagement_log_ratio() -> Column:
    """Measure how much better baseline views explain the day's likes and comments than total views do.

    Returns a clamped Poisson log-likelihood ratio based on the video's historical engagement rate,
    or 0 if engagement counts are hidden or decreased.
    """
    previous_engagements = F.col("previous_like_count").cast("double") + F.col(
        "previous_comment_count"
    )
    new_engagements = (
        F.col("like_count").cast("double")
        + F.col("comment_count")
        - previous_engagements
    )
    engagement_rate = previous_engagements / F.col("previous_view_count")
    log_ratio = engagement_rate * F.col("excess_views") - new_engagements * F.log(
        F.col("daily_views") / F.col("usual_views")
    )
    return F.when(
        (previous_engagements > 0) & (new_engagements >= 0),
        clamp(log_ratio, -RESPONSE_ODDS, RESPONSE_ODDS),
    ).otherwise(0.0)

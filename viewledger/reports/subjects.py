"""Content reports: views by topic category and title term, and channel similarity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.models.metrics import filter_fully_keyed
from viewledger.operators.neighbours import nearest_neighbours
from viewledger.operators.ranking import exact_quantiles, value_counts
from viewledger.operators.snapshots import latest_per_key, filter_latest_date
from viewledger.storage import materialize

# A term is a sequence of Unicode letters, marks and decimal digits.
TERM_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"
TERM_MIN_VIDEOS = 3
NUM_PEERS = 5


def categories() -> Column:
    """Return a snapshot's distinct, non-null topic categories."""
    return F.array_distinct(F.array_compact("topic_categories"))


def terms(text: Column) -> Column:
    """Tokenize text into distinct lowercase terms."""
    return F.array_distinct(
        F.transform(
            F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0), lambda t: F.lower(t)
        )
    )


def latest_versions(staged: DataFrame, *columns: str) -> DataFrame:
    """Return each video's channel id and `columns` from its latest snapshot with non-null keys."""
    versions = filter_fully_keyed(staged).select(
        "video_id", "snapshot_date", "channel_id", *columns
    )
    return latest_per_key(versions, ["video_id"], ["snapshot_date"])


def similar_channels(staged: DataFrame, k: int = NUM_PEERS) -> DataFrame:
    """Find each channel's k nearest neighbours by cosine similarity of video counts per category."""
    features = (
        latest_versions(staged, "topic_categories")
        .select(
            F.col("channel_id").alias("id"), F.explode(categories()).alias("feature")
        )
        .groupBy("id", "feature")
        .agg(F.count("*").alias("value"))
    )
    return nearest_neighbours(features, k).toDF(
        "channel_id", "place", "peer_channel_id", "similarity"
    )


def category_performance(metrics: DataFrame) -> DataFrame:
    """Aggregate daily views by category, both in full and attributed equally across a video's categories.

    Uncategorized videos fall under a null category, so attributed views sum to the daily total.
    """
    return (
        filter_fully_keyed(metrics)
        .withColumn("categories", categories())
        .withColumn(
            "shared_views",
            F.col("daily_views") / F.greatest(F.array_size("categories"), F.lit(1)),
        )
        .withColumn("category", F.explode_outer("categories"))
        .groupBy("snapshot_date", "category")
        .agg(
            F.count("*").alias("videos"),
            F.count_distinct("channel_id").alias("channels"),
            F.sum("daily_views").alias("views_gained"),
            F.sum("shared_views").alias("attributed_views"),
        )
    )


def title_term_performance(metrics: DataFrame) -> DataFrame:
    """Compute total daily views and median view count per video title term on the latest date."""
    tokens = materialize(
        filter_latest_date(filter_fully_keyed(metrics)).select(
            F.explode(terms(F.col("video_title"))).alias("term"),
            "channel_id",
            "daily_views",
            "view_count",
        )
    )
    totals = tokens.groupBy("term").agg(
        F.count("*").alias("videos"),
        F.count_distinct("channel_id").alias("channels"),
        F.sum("daily_views").alias("total_daily_views"),
    )
    medians = exact_quantiles(
        value_counts(tokens, ["term"], "view_count"),
        ["term"],
        "view_count",
        {"median_views": 0.5},
    )
    return totals.where(F.col("videos") >= TERM_MIN_VIDEOS).join(medians, "term")

"""Extraction metrics: video counts per channel, catalogue changes and API quota usage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewledger import schemas
from viewledger.operators.joins import join_lookup
from viewledger.operators.snapshots import drop_null_rows, union_batches
from viewledger.sources.responses import (
    PAGINATION_KEY,
    get_completed_paginations,
    get_allowed_attempts,
    explode_playlist_items,
    is_successful_call,
)
from viewledger.sources.roster import deduplicate_roster_channels
from viewledger.sources.service import RecordedService


def discovery_counts(
    roster: DataFrame, lookups: DataFrame, pages: DataFrame, dates: list
) -> DataFrame:
    """Count the listed video ids per roster channel and date: 0 for an empty playlist, null if unknown."""
    item_counts = (
        explode_playlist_items(pages)
        .groupBy(*PAGINATION_KEY)
        .agg(
            F.count("*").alias("video_count"),
            F.count_distinct("video_id").alias("distinct_videos"),
        )
    )
    playlist_counts = (
        get_completed_paginations(pages)
        .join(item_counts, list(PAGINATION_KEY), "left")
        .fillna(0, ["video_count", "distinct_videos"])
    )
    channel_dates = deduplicate_roster_channels(roster).withColumn(
        "execution_date", F.explode(F.lit(dates).cast("array<date>"))
    )
    resolved = channel_dates.join(lookups, list(schemas.CHANNEL_REQUEST), "left")
    return join_lookup(resolved, playlist_counts, PAGINATION_KEY).select(
        "execution_date", "channel_id", "name", "video_count", "distinct_videos"
    )


def pagination_costs(pages: DataFrame) -> DataFrame:
    """Return the pagination outcome, pages requested, quota units used and item count per playlist and date."""
    return pages.groupBy(*PAGINATION_KEY).agg(
        F.max_by("outcome", "page_no").alias("outcome"),
        F.count("*").alias("pages_requested"),
        F.zeroifnull(F.sum("spent.calls")).alias("quota_units"),
        F.zeroifnull(F.sum(F.array_size("items"))).alias("video_count"),
    )


def catalogue_changes(pages: DataFrame) -> DataFrame:
    """Return the videos added to or removed from each playlist since its previous completed pagination.

    Incomplete paginations are skipped, since videos on their missing pages would be reported as removed.
    """
    playlist_window = Window.partitionBy("playlist_id").orderBy("execution_date")
    paginations = get_completed_paginations(pages).withColumns(
        {
            "earlier": F.lag("execution_date").over(playlist_window),
            "later": F.lead("execution_date").over(playlist_window),
        }
    )
    # Each listing is compared twice: against the previous listing and against the next one.
    comparisons = F.array(
        F.struct(
            "execution_date",
            F.col("earlier").alias("previous_date"),
            F.lit("added").alias("side"),
        ),
        F.struct(
            F.col("later").alias("execution_date"),
            F.col("execution_date").alias("previous_date"),
            F.lit("removed").alias("side"),
        ),
    )
    listings = join_lookup(
        drop_null_rows(explode_playlist_items(pages), "video_id"),
        paginations,
        PAGINATION_KEY,
        "inner",
    )
    return (
        drop_null_rows(
            listings.select("playlist_id", "video_id", F.inline(comparisons)),
            "execution_date",
            "previous_date",
        )
        .groupBy(*PAGINATION_KEY, "video_id", "previous_date")
        .agg(F.min("side").alias("change_type"), F.max("side").alias("other_side"))
        .where(F.col("change_type") == F.col("other_side"))
        .drop("other_side")
    )


def quota_usage(service: RecordedService) -> DataFrame:
    """Return quota usage per day and endpoint.

    Every call costs one unit. One unit per successful request is useful; all others count as wasted.
    """
    calls = union_batches(
        _normalize_calls("channels", service.channels, "channel_id"),
        _normalize_calls("playlists", service.playlists, "playlist_id", "page_token"),
        _normalize_calls("videos", service.videos, "video_ids"),
    )
    group_keys = ["execution_date", "endpoint"]
    call_counts = calls.groupBy(*group_keys).agg(
        F.count("*").alias("quota_units"),
        F.count_if(~F.col("succeeded")).alias("failed_calls"),
    )
    request_counts = (
        get_allowed_attempts(calls, [*group_keys, "request"])
        .groupBy(*group_keys, "request")
        .agg(F.bool_or("succeeded").alias("answered"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("requests"),
            F.count_if(~F.col("answered")).alias("lost_requests"),
        )
    )
    successful_requests = F.col("requests") - F.col("lost_requests")
    return call_counts.join(request_counts, group_keys).withColumn(
        "wasted_units", F.col("quota_units") - successful_requests
    )


def _normalize_calls(endpoint: str, calls: DataFrame, *request_keys: str) -> DataFrame:
    return calls.select(
        "execution_date",
        F.lit(endpoint).alias("endpoint"),
        F.array(*request_keys).alias("request"),
        "call_id",
        is_successful_call().alias("succeeded"),
    )

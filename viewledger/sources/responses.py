"""Transform video service calls into playlists, playlist items, detail requests and flattened records."""

from collections.abc import Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger import schemas
from viewledger.functions.parsing import parse_instant, parse_integer, with_nested_json
from viewledger.functions.times import floor_div, time_literal
from viewledger.operators.graphs import SHORT_CHAIN_LINKS, traverse_chains
from viewledger.operators.ranking import running_totals, top_per_group
from viewledger.operators.snapshots import drop_null_rows
from viewledger.sources.service import HTTP_OK, MAX_ATTEMPTS
from viewledger.storage import materialize

# The fields used from each endpoint's response. Counters arrive quoted, so they are read as strings.
CHANNEL_RESPONSE_SCHEMA = "struct<items:array<struct<contentDetails:struct<relatedPlaylists:struct<uploads:string>>>>>"
PLAYLIST_RESPONSE_SCHEMA = """struct<
    items:array<struct<contentDetails:struct<videoId:string, videoPublishedAt:string>>>,
    nextPageToken:string>"""
VIDEO_RESPONSE_SCHEMA = """struct<items:array<struct<
    id:string,
    snippet:struct<
        channelId:string, channelTitle:string, title:string, description:string, publishedAt:string>,
    statistics:struct<viewCount:string, likeCount:string, commentCount:string>,
    topicDetails:struct<topicCategories:array<string>>>>>"""
STATISTICS_FIELDS = {
    "view_count": "viewCount",
    "like_count": "likeCount",
    "comment_count": "commentCount",
}

# Maximum number of ids the service accepts in one detail request.
MAX_BATCH_SIZE = 50

PAGINATION_KEY = ("execution_date", "playlist_id")

# An empty token ends pagination and is never requested, so it is a safe sentinel for the first page's null token.
_FIRST_PAGE_TOKEN = ""


def is_successful_call() -> Column:
    """Return a null-safe check for HTTP 200, which is false rather than null after a timeout."""
    return F.col("http_status").eqNullSafe(HTTP_OK)


def get_allowed_attempts(calls: DataFrame, request_keys: Sequence[str]) -> DataFrame:
    """Return each request's calls up to the retry limit, numbered in an `attempt` column."""
    return top_per_group(calls, request_keys, ["call_id"], MAX_ATTEMPTS, "attempt")


def get_final_responses(
    calls: DataFrame, request_keys: Sequence[str], response_schema: str
) -> DataFrame:
    """Return the final call of each request, with its `attempt` number and its parsed response in `answer`.

    The first successful attempt ends a request. `answer` is null if no attempt succeeded or the body is not
    a JSON object. `spent` holds the call count and the earliest and latest call timestamps.
    """
    parsed = with_nested_json(
        calls, F.when(is_successful_call(), F.col("body")), response_schema, "answer"
    ).drop("body")
    request_window = Window.partitionBy(*request_keys)
    first_success = F.min(F.when(is_successful_call(), F.col("attempt"))).over(
        request_window
    )
    running_window = request_window.orderBy("call_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    call_stats = _call_stats(
        F.col("attempt"),
        F.min("called_at").over(running_window),
        F.max("called_at").over(running_window),
    )
    return (
        get_allowed_attempts(parsed, request_keys)
        .withColumn("spent", call_stats)
        .withColumn(
            "final", F.coalesce(first_success, F.max("attempt").over(request_window))
        )
        .where(F.col("attempt") == F.col("final"))
        .select(*request_keys, "call_id", "called_at", "attempt", "spent", "answer")
    )


def _call_stats(call_count: Column, earliest: Column, latest: Column) -> Column:
    return F.struct(
        call_count.cast("bigint").alias("calls"),
        earliest.alias("earliest"),
        latest.alias("latest"),
    )


def aggregate_call_stats() -> Column:
    """Aggregate the call statistics in `spent` across requests."""
    return _call_stats(
        F.sum("spent.calls"), F.min("spent.earliest"), F.max("spent.latest")
    )


def _item_count() -> Column:
    return F.coalesce(F.array_size("answer.items"), F.lit(0))


def resolve_playlists(channel_calls: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return each requested channel's uploads playlist, or a `status` explaining why it could not be resolved.

    `passthrough_columns` are copied from the final response to the output.
    """
    playlist_id = F.get("answer.items", 0)["contentDetails"]["relatedPlaylists"][
        "uploads"
    ]
    status = (
        F.when(F.col("answer").isNull(), "unanswered")
        .when(_item_count() == 0, "not_found")
        .when(playlist_id.isNull(), "no_playlist")
        .otherwise("ok")
    )
    return get_final_responses(
        channel_calls, list(schemas.CHANNEL_REQUEST), CHANNEL_RESPONSE_SCHEMA
    ).select(
        *schemas.CHANNEL_REQUEST,
        status.alias("status"),
        playlist_id.alias("playlist_id"),
        F.col("attempt").alias("attempts"),
        *passthrough_columns,
    )


def paginate_playlists(
    playlist_calls: DataFrame,
    cutoff: datetime | None = None,
    short_chain_links: int = SHORT_CHAIN_LINKS,
) -> DataFrame:
    """Return the pages reachable through continuation tokens, numbered in order, each with its `items`.

    A page's `outcome` is 'more', except on the final page, where it is 'unanswered', 'empty', 'last', or
    'loop' if its token points to a page already requested. With a `cutoff`, pagination ends in 'cutoff'
    at the first older item, and the page's `items` are truncated before it, even if newer ones follow.
    """
    token = F.col("page_token")
    next_token = F.nullif(F.col("answer.nextPageToken"), F.lit(""))
    has_response = F.col("answer").isNotNull()
    items = F.col("answer.items.contentDetails")
    cutoff_position = (
        F.lit(0) if cutoff is None else _first_position_before_cutoff(items, cutoff)
    )
    pages = materialize(
        get_final_responses(
            playlist_calls, list(schemas.PAGE_REQUEST), PLAYLIST_RESPONSE_SCHEMA
        ).select(
            *PAGINATION_KEY,
            F.when(token.isNull(), _FIRST_PAGE_TOKEN)
            .when(token != "", token)
            .alias("node"),
            F.when((_item_count() > 0) & (cutoff_position == 0), next_token).alias(
                "successor"
            ),
            F.when(has_response, F.col("call_id")).alias("call_id"),
            F.when(has_response, _item_count()).alias("item_count"),
            F.when(cutoff_position > 0, F.slice(items, 1, cutoff_position - 1))
            .otherwise(items)
            .alias("items"),
            (cutoff_position > 0).alias("reaches_cutoff"),
            "spent",
        )
    )
    outcome = (
        F.when(F.col("call_id").isNull(), "unanswered")
        .when(F.col("reaches_cutoff"), "cutoff")
        .when(F.col("item_count") == 0, "empty")
        .when(F.col("successor").isNull(), "last")
        .when(F.col("is_last"), "loop")
        .otherwise("more")
    )
    steps = traverse_chains(pages, PAGINATION_KEY, _FIRST_PAGE_TOKEN, short_chain_links)
    return steps.join(pages, [*PAGINATION_KEY, "node"], "left").select(
        *PAGINATION_KEY,
        F.col("step").alias("page_no"),
        F.nullif(F.col("node"), F.lit(_FIRST_PAGE_TOKEN)).alias("page_token"),
        "call_id",
        "item_count",
        outcome.alias("outcome"),
        "items",
        "spent",
    )


def _first_position_before_cutoff(items: Column, cutoff: datetime) -> Column:
    """Return the 1-based position of the first item published before the cutoff, or 0 if there is none."""
    is_before_cutoff = F.transform(
        items, lambda item: _published_at(item) < time_literal(cutoff)
    )
    return F.coalesce(F.array_position(is_before_cutoff, True), F.lit(0)).cast("int")


def _published_at(item: Column) -> Column:
    return parse_instant(item["videoPublishedAt"]).cast("timestamp_ntz")


def get_completed_paginations(pages: DataFrame) -> DataFrame:
    """Return the keys of paginations that completed rather than stopping at a failed request."""
    return pages.where(~F.col("outcome").isin("more", "unanswered")).select(
        *PAGINATION_KEY
    )


def explode_playlist_items(pages: DataFrame) -> DataFrame:
    """Return one row per playlist item with its position, keeping duplicates and items without an id."""
    return pages.select(
        *PAGINATION_KEY, "page_no", F.posexplode("items").alias("index", "item")
    ).select(
        *PAGINATION_KEY,
        "page_no",
        (F.col("index") + 1).alias("item_no"),
        F.col("item.videoId").alias("video_id"),
        _published_at(F.col("item")).alias("published_at"),
    )


def build_id_batches(items: DataFrame, size: int = MAX_BATCH_SIZE) -> DataFrame:
    """Split each playlist's video ids into comma-separated batches for detail requests, preserving order."""
    if not 1 <= size <= MAX_BATCH_SIZE:
        raise ValueError(
            f"A detail request takes 1 to {MAX_BATCH_SIZE} ids, not {size}"
        )
    ids = drop_null_rows(items, "video_id").select(
        *PAGINATION_KEY, "page_no", "item_no", "video_id", F.lit(1).alias("ids")
    )
    ordered_ids = F.array_sort(F.collect_list(F.struct("ids_before", "video_id")))[
        "video_id"
    ]
    return (
        running_totals(ids, PAGINATION_KEY, ["page_no", "item_no"], ["ids"])
        .groupBy(
            *PAGINATION_KEY,
            (floor_div(F.col("ids_before"), size) + 1).cast("int").alias("batch_no"),
        )
        .agg(
            F.count("*").cast("int").alias("id_count"),
            F.array_join(ordered_ids, ",").alias("video_ids"),
        )
    )


def parse_detail_responses(video_calls: DataFrame) -> DataFrame:
    """Return one row per successful detail request with its flattened `items`. Invalid items have a `problem`."""
    responses = drop_null_rows(
        get_final_responses(
            video_calls, list(schemas.DETAIL_REQUEST), VIDEO_RESPONSE_SCHEMA
        ),
        "answer",
    )
    timestamped = responses.withColumns(
        {
            "snapshot_date": F.col("execution_date").cast("string"),
            "extracted_at": F.date_format(
                "called_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"
            ),
        }
    )
    return timestamped.select(
        *schemas.DETAIL_REQUEST, "call_id", "spent", _flatten_items().alias("items")
    )


@cache
def _flatten_items() -> Column:
    return F.coalesce(F.transform("answer.items", _flatten_item), F.array())


def _flatten_item(item: Column) -> Column:
    snippet = item["snippet"]
    counters = {
        name: parse_integer(F.coalesce(item["statistics"][field], F.lit("0")))
        for name, field in STATISTICS_FIELDS.items()
    }
    problem = F.when(item["id"].isNull(), "missing_id")
    for counter in counters.values():
        problem = problem.when(counter.isNull(), "bad_counter")
    return F.struct(
        item["id"].alias("video_id"),
        snippet["channelId"].alias("channel_id"),
        snippet["channelTitle"].alias("channel_title"),
        snippet["title"].alias("title"),
        snippet["description"].alias("description"),
        snippet["publishedAt"].alias("published_at"),
        *(counter.alias(name) for name, counter in counters.items()),
        F.coalesce(item["topicDetails"]["topicCategories"], F.array()).alias(
            "topic_categories"
        ),
        F.col("snapshot_date"),
        F.col("extracted_at"),
        problem.alias("problem"),
    )


def _explode_detail_items(video_calls: DataFrame) -> DataFrame:
    items = parse_detail_responses(video_calls).select(
        "call_id", F.posexplode_outer("items").alias("index", "item")
    )
    return drop_null_rows(items, "index").select(
        "call_id", (F.col("index") + 1).alias("item_no"), "item.*"
    )


def get_valid_detail_records(video_calls: DataFrame) -> DataFrame:
    """Return the twelve-field record for each valid detail item. Hidden (missing) counters default to 0."""
    return (
        _explode_detail_items(video_calls)
        .where(F.col("problem").isNull())
        .drop("problem")
    )


def bad_detail_items(video_calls: DataFrame) -> DataFrame:
    """Return the detail items that have a missing id or a non-integer counter, with their call ids."""
    return drop_null_rows(_explode_detail_items(video_calls), "problem").select(
        "call_id", "item_no", "video_id", "problem"
    )

"""Extraction steps over a folder of exported tables."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from viewledger import schemas
from viewledger.dataset import Dataset
from viewledger.defaults import RECENT_UPLOADS_SINCE
from viewledger.operators.snapshots import union_batches
from viewledger.sources import discovery, responses
from viewledger.storage import create_temp_folder

log = logging.getLogger(__name__)


def _read_playlist_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.paginate_playlists(Dataset(spark, data_dir).playlist_calls)


def channel_roster_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all roster entries, flagging those that would fail a run."""
    return Dataset(spark, data_dir).roster


def uploads_playlist_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested channel's uploads playlist, or the reason it could not be resolved."""
    return responses.resolve_playlists(Dataset(spark, data_dir).channel_calls)


def paged_response_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page reachable through continuation tokens, with its pagination outcome."""
    return _read_playlist_pages(spark, data_dir).drop("items", "spent")


def playlist_items_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per playlist item, with its position in the listing."""
    return responses.explode_playlist_items(_read_playlist_pages(spark, data_dir))


def published_after_cutoff(
    spark: SparkSession, data_dir: str, cutoff: datetime = RECENT_UPLOADS_SINCE
) -> DataFrame:
    """Return each playlist's items, stopping before the first one older than the cutoff."""
    return responses.explode_playlist_items(
        responses.paginate_playlists(Dataset(spark, data_dir).playlist_calls, cutoff)
    )


def summarize_cutoff_pagination(
    spark: SparkSession, data_dir: str, cutoff: datetime | None = RECENT_UPLOADS_SINCE
) -> DataFrame:
    """Return costs and item counts when pagination stops at the first page with an item older than the cutoff."""
    return discovery.pagination_costs(
        responses.paginate_playlists(Dataset(spark, data_dir).playlist_calls, cutoff)
    )


def batch_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch each playlist's video ids into detail requests."""
    return responses.build_id_batches(playlist_items_flatten(spark, data_dir))


def flatten_video_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a flattened record for each valid item in the detail responses."""
    return responses.get_valid_detail_records(Dataset(spark, data_dir).video_calls)


def bad_detail_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid detail items that fail their run, with their call ids."""
    return responses.bad_detail_items(Dataset(spark, data_dir).video_calls)


def union_record_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all records waiting to be landed: those already extracted and those still in detail responses."""
    new_records = flatten_video_details(spark, data_dir).select(*schemas.RECORD)
    return union_batches(Dataset(spark, data_dir).video_records, new_records)


def channel_discovery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listed video ids per roster channel and extraction date."""
    dataset = Dataset(spark, data_dir)
    lookups = responses.resolve_playlists(dataset.channel_calls)
    return discovery.discovery_counts(
        dataset.roster,
        lookups,
        _read_playlist_pages(spark, data_dir),
        dataset.service.dates(),
    )


def catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos added to or removed from each playlist between extractions."""
    return discovery.catalogue_changes(_read_playlist_pages(spark, data_dir))


def api_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quota used, quota wasted and failed request counts per day and endpoint."""
    return discovery.quota_usage(Dataset(spark, data_dir).service)

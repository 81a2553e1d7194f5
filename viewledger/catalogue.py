"""Registry of named queries over exported tables, and of warehouse reports, models and streaming jobs."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewledger.learning import inflation, jobs
from viewledger.learning import queries as learning_queries
from viewledger.models import history, merge_replay
from viewledger.models import queries as model_queries
from viewledger.models.staging import parse_raw_rows
from viewledger.plans import queries as job_queries
from viewledger.plans.stage import recent_metrics
from viewledger.plans.summaries import activity_sketches
from viewledger.quality import coverage, loads
from viewledger.quality import queries as quality_queries
from viewledger.reports import (
    channels,
    identity,
    series,
    sketches,
    star,
    subjects,
    videos,
)
from viewledger.reports import queries as report_queries
from viewledger.sources import discovery, responses
from viewledger.sources import queries as source_queries
from viewledger.sources.roster import read_roster_files, parse_roster_entries
from viewledger.sources.service import RecordedService, read_call_stream
from viewledger.storage import BATCH_BYTES
from viewledger.streaming import milestones, models, monitors
from viewledger.streaming import queries as stream_queries
from viewledger.warehouse import Warehouse

_QUERY_MODULES = (
    source_queries,
    job_queries,
    model_queries,
    quality_queries,
    report_queries,
    stream_queries,
    learning_queries,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _QUERY_MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

# Report name -> (report function, *input layers).
REPORTS = {
    "top_videos_by_velocity": (
        star.top_videos_by_velocity,
        "fact",
        "dim_videos",
        "dim_channels",
    ),
    "channel_engagement": (star.channel_engagement, "fact", "dim_channels"),
    "channel_scorecard": (channels.channel_scorecard, "newest_metrics"),
    "channel_daily_trend": (channels.channel_daily_trend, "metrics"),
    "weekly_channel_growth": (channels.weekly_channel_growth, "metrics"),
    "roster_topic_rollup": (channels.roster_topic_rollup, "metrics", "roster"),
    "channel_view_concentration": (channels.view_concentration, "newest_metrics"),
    "back_catalogue_share": (channels.back_catalogue_share, "metrics"),
    "publishing_cadence": (channels.publishing_cadence, "dim_videos"),
    "launch_curve": (channels.launch_curve, "metrics"),
    "channel_identity_groups": (identity.identity_groups, "dim_channels"),
    "top_videos_per_channel": (videos.top_videos_per_channel, "metrics"),
    "trending_videos": (videos.trending_videos, "fortnight_metrics"),
    "engagement_peer_rank": (videos.engagement_peer_rank, "newest_metrics"),
    "gap_filled_daily_views": (series.gap_filled_daily_views, "metrics"),
    "smoothed_view_velocity": (series.smoothed_view_velocity, "metrics"),
    "view_spikes": (series.view_spikes, "metrics"),
    "retitle_impact": (series.retitle_impact, "metrics"),
    "view_decay_fit": (series.view_decay_fit, "metrics"),
    "topic_category_performance": (subjects.category_performance, "metrics"),
    "title_term_performance": (subjects.title_term_performance, "newest_metrics"),
    "similar_channels": (subjects.similar_channels, "staging"),
    "approx_active_videos": (sketches.weekly_active_videos, "activity_sketches"),
    "approx_daily_view_quantiles": (sketches.daily_view_quantiles, "metrics"),
    "approx_heavy_channels": (sketches.heavy_channels, "raw"),
    "inflated_view_detection": (inflation.inflation_scores, "staging"),
    "video_title_history": (history.video_title_history, "metrics"),
    "channel_title_history": (history.channel_title_history, "metrics"),
    "daily_merge_replay": (merge_replay.replay_daily_merges, "typed"),
    "load_summary": (loads.load_summary, "raw"),
    "payload_schema_drift": (loads.schema_drift, "raw"),
    "restatement_audit": (loads.restatements, "typed"),
    "late_arrival_profile": (loads.late_arrivals, "typed"),
    "channel_day_coverage": (coverage.channel_day_coverage, "metrics"),
    "delta_reconciliation": (coverage.delta_reconciliation, "metrics"),
    "roster_coverage": (coverage.roster_coverage, "metrics", "roster"),
}

# Audit name -> (audit function, call log reader).
CALL_AUDITS = {
    "api_quota_usage": (discovery.quota_usage, RecordedService.from_every_run),
    "uploads_playlist_resolve": (
        lambda log: responses.resolve_playlists(log.channels),
        RecordedService.from_call_log,
    ),
    "bad_detail_items": (
        lambda log: responses.bad_detail_items(log.videos),
        RecordedService.from_call_log,
    ),
    "catalogue_changes": (
        lambda log: discovery.catalogue_changes(
            responses.paginate_playlists(log.playlists)
        ),
        RecordedService.from_call_log,
    ),
}

# Model name -> (training job, scoring job, *input layers shared by both).
MODELS = {
    jobs.FORECAST: (jobs.train_forecast, jobs.score_forecast, "metrics"),
    jobs.TOPICS: (jobs.train_topics, jobs.score_topics, "staging", "roster"),
    jobs.SEGMENTS: (jobs.train_segments, jobs.score_segments, "newest_metrics"),
}

# Streaming job name -> (start function, *sources). A source is the raw table or an API endpoint's call log.
STREAMS = {
    "staging": (models.start_staging, "raw"),
    "fact": (models.start_fact, "raw"),
    "leaderboard": (models.start_leaderboard, "raw"),
    "milestones": (milestones.start_milestones, "raw"),
    "channel_freshness": (monitors.start_channel_freshness, "raw"),
    "api_error_rates": (
        monitors.start_api_error_rates,
        "channels",
        "playlists",
        "videos",
    ),
    "hydration": (monitors.start_hydration_watch, "playlists", "videos"),
}


def run_report(
    warehouse: Warehouse, name: str, roster_path: str | None = None
) -> DataFrame:
    """Run a report on the persisted warehouse layers. Only load audits re-parse raw payloads."""
    report_fn, *layers = REPORTS[name]
    return report_fn(*_read_layers(warehouse, layers, roster_path))


def run_call_audit(spark: SparkSession, name: str, call_log_path: str) -> DataFrame:
    """Run an audit on the API calls logged during extraction."""
    audit_fn, read_fn = CALL_AUDITS[name]
    return audit_fn(read_fn(spark, call_log_path))


def train_model(
    warehouse: Warehouse, name: str, roster_path: str | None = None
) -> DataFrame:
    """Train and save a model, and return the rows it was evaluated on."""
    train_fn, _, *layers = MODELS[name]
    return train_fn(warehouse, *_read_layers(warehouse, layers, roster_path))


def score_with_model(
    warehouse: Warehouse, name: str, roster_path: str | None = None
) -> DataFrame:
    """Score the current warehouse data with a saved model."""
    _, score_fn, *layers = MODELS[name]
    return score_fn(warehouse, *_read_layers(warehouse, layers, roster_path))


def start_stream_job(
    warehouse: Warehouse,
    name: str,
    call_log_path: str | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming job that reads the warehouse's own raw table or the extraction call log."""
    start_fn, *sources = STREAMS[name]
    if sources == ["raw"]:
        batch_bytes = (
            milestones.get_max_batch_bytes(warehouse.spark)
            if name == "milestones"
            else BATCH_BYTES
        )
        return start_fn(
            warehouse, warehouse.raw_stream(batch_bytes), every=trigger_interval
        )
    if call_log_path is None:
        raise FileNotFoundError(
            f"The stream {name} needs a call log, and none was named"
        )
    return start_fn(
        warehouse,
        *(
            read_call_stream(warehouse.spark, call_log_path, source)
            for source in sources
        ),
        every=trigger_interval,
    )


def _read_layers(
    warehouse: Warehouse, layer_names: list[str], roster_path: str | None
) -> list[DataFrame]:
    if "roster" in layer_names and roster_path is None:
        raise FileNotFoundError("This needs rosters, and none were named")
    layer_readers = {
        "raw": warehouse.raw,
        "typed": lambda: parse_raw_rows(warehouse.raw(), topics=False),
        "staging": warehouse.staging.read,
        "metrics": warehouse.metrics,
        "newest_metrics": lambda: recent_metrics(warehouse, 0),
        "fortnight_metrics": lambda: recent_metrics(warehouse, 13),
        "activity_sketches": lambda: activity_sketches(warehouse),
        "fact": warehouse.facts,
        "dim_videos": warehouse.dim_videos.read,
        "dim_channels": warehouse.dim_channels.read,
        "roster": lambda: parse_roster_entries(
            read_roster_files(warehouse.spark, roster_path)
        ),
    }
    return [layer_readers[name]() for name in layer_names]

"""Column names and types of every stored table, in column order."""

from collections.abc import Mapping

Columns = Mapping[str, str]

COUNTERS = ("view_count", "like_count", "comment_count")
GAINS = ("daily_views", "daily_likes", "daily_comments")
SNAPSHOT_KEY = ("video_id", "snapshot_date")

ROSTER_FILES = {"config_path": "string", "body": "string"}

LANDED_FILES = {
    "object_key": "string",
    "uploaded_at": "timestamp_ntz",
    "content": "binary",
}

# The columns that identify a request to each endpoint of the video service.
CHANNEL_REQUEST = {"execution_date": "date", "channel_id": "string"}
PAGE_REQUEST = {
    "execution_date": "date",
    "playlist_id": "string",
    "page_token": "string",
}
DETAIL_REQUEST = {"execution_date": "date", "video_ids": "string"}

# A call is one attempt at a request. Status and body are null after a timeout.
CALL_RESULT = {"called_at": "timestamp_ntz", "http_status": "int", "body": "string"}
CHANNEL_CALLS = {"call_id": "bigint", **CHANNEL_REQUEST, **CALL_RESULT}
PLAYLIST_CALLS = {"call_id": "bigint", **PAGE_REQUEST, **CALL_RESULT}
VIDEO_CALLS = {"call_id": "bigint", **DETAIL_REQUEST, **CALL_RESULT}

# One observation of one video, as extraction lands it.
RECORD = {
    "video_id": "string",
    "channel_id": "string",
    "channel_title": "string",
    "title": "string",
    "description": "string",
    "published_at": "string",
    "view_count": "bigint",
    "like_count": "bigint",
    "comment_count": "bigint",
    "topic_categories": "array<string>",
    "snapshot_date": "string",
    "extracted_at": "string",
}

# An attempt at some runs is named by its start in microseconds.
EXTRACT_RUNS = {
    "config_path": "string",
    "execution_date": "date",
    "status": "string",
    "failed_stage": "string",
    "channel_count": "bigint",
    "records_extracted": "bigint",
    "failed_channel": "string",
    "payload": "string",
    "bytes": "bigint",
    "location": "string",
    "elapsed_ms": "bigint",
    "attempt": "bigint",
}

EXTRACT_LOG = {
    "config_path": "string",
    "execution_date": "date",
    "entry_no": "int",
    "channel_id": "string",
    "name": "string",
    "run_status": "string",
    **dict.fromkeys(
        ("video_count", "records_fetched", "quota_units", "duration_ms"), "bigint"
    ),
    "failed_stage": "string",
    "attempt": "bigint",
}

LINEAGE = {
    "execution_date": "date",
    "ingested_at": "timestamp_ntz",
    "source_file": "string",
}

RAW = {"raw_payload": "string", **LINEAGE}

REJECTS = {**RAW, "reason": "string"}

INVALID_FILES = {**LINEAGE, "problem": "string"}

STAGING = {
    "video_id": "string",
    "channel_id": "string",
    "video_title": "string",
    "channel_title": "string",
    "video_description": "string",
    "published_at": "timestamp_ntz",
    "view_count": "bigint",
    "like_count": "bigint",
    "comment_count": "bigint",
    "topic_categories": "array<string>",
    "snapshot_date": "date",
    "extracted_at": "timestamp",
    **LINEAGE,
}

# The part of a staged row that the marts are built from.
SNAPSHOT = {
    "video_id": "string",
    "channel_id": "string",
    "video_title": "string",
    "channel_title": "string",
    "published_at": "timestamp_ntz",
    "snapshot_date": "date",
    "view_count": "bigint",
    "like_count": "bigint",
    "comment_count": "bigint",
}

DAILY_METRICS = {
    **SNAPSHOT,
    **dict.fromkeys(GAINS, "bigint"),
    "engagement_rate_pct": "double",
}

DIM_VIDEOS = {
    "video_id": "string",
    "channel_id": "string",
    "video_title": "string",
    "published_at": "timestamp_ntz",
    "metadata_last_updated_date": "date",
}

DIM_CHANNELS = {
    "channel_id": "string",
    "channel_title": "string",
    "first_video_published_at": "timestamp_ntz",
    "latest_video_published_at": "timestamp_ntz",
    "total_tracked_videos": "bigint",
    "last_telemetry_date": "date",
}

FACT = {
    "performance_pk": "string",
    "video_id": "string",
    "channel_id": "string",
    "snapshot_date": "date",
    "daily_views": "bigint",
    "daily_likes": "bigint",
    "daily_comments": "bigint",
    "cumulative_views": "bigint",
    "cumulative_likes": "bigint",
    "cumulative_comments": "bigint",
    "engagement_rate_pct": "double",
}

STORED_FACT = {**FACT, "updated_at": "timestamp_ntz"}

ACTIVITY_SKETCHES = {
    "channel_id": "string",
    "snapshot_date": "date",
    "active_videos": "binary",
}


def to_ddl(columns: Columns) -> str:
    """Spell columns as a schema string for readers."""
    return ", ".join(f"`{name}` {kind}" for name, kind in columns.items())

"""Live and recorded video service clients that expose API calls as tables with one row per attempt.

All downstream steps read these tables, so live runs and replays share the same logic and no later
step can consume quota by fetching again.
"""

import json
import re
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from itertools import islice
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewledger import schemas
from viewledger.functions.parsing import TIME_PATTERN
from viewledger.functions.times import to_naive_utc
from viewledger.schemas import Columns, to_ddl
from viewledger.storage import Table
from viewledger.workers import ship_package

# Retry policy: maximum attempts per request and the bounds of the exponential backoff between them.
MAX_ATTEMPTS = 5
MIN_WAIT_SECONDS = 2
MAX_WAIT_SECONDS = 30
HTTP_OK = 200

# Takes the endpoint ('channels', 'playlists' or 'videos') and the request's columns. Returns the HTTP
# status and the body, or raises TimeoutError or ConnectionError.
Fetch = Callable[[str, dict], tuple[int, str]]

_CALLS_PER_BATCH = 200
_CALL_RESULT_SCHEMA = pa.schema(
    [
        ("called_at", pa.timestamp("us")),
        ("http_status", pa.int32()),
        ("body", pa.string()),
    ]
)


class VideoService(Protocol):
    """Provides the API calls for a DataFrame of requests. Results may also include calls for other requests."""

    def channel_calls(self, requests: DataFrame) -> DataFrame:
        """Look up each `execution_date` and `channel_id`."""

    def playlist_calls(
        self, requests: DataFrame, cutoff: datetime | None = None
    ) -> DataFrame:
        """Fetch the pages of each `execution_date` and `playlist_id`, up to the first with an item before `cutoff`."""

    def video_calls(self, requests: DataFrame) -> DataFrame:
        """Fetch the details of each `execution_date` and `video_ids`."""


@dataclass(frozen=True)
class RecordedService:
    """Replays previously recorded calls. Requests without a recorded call get no response."""

    channels: DataFrame
    playlists: DataFrame
    videos: DataFrame

    @classmethod
    def from_call_log(cls, spark: SparkSession, call_log: str) -> "RecordedService":
        """Load a `LiveService` call log for replay, keeping only the latest run's calls for each request."""

        def read_latest_calls(endpoint: str) -> DataFrame:
            calls = _call_log_table(spark, call_log, endpoint).read()
            latest_run = F.max("run").over(
                Window.partitionBy(*_REQUEST_COLUMNS[endpoint])
            )
            return (
                calls.withColumn("counts", F.col("run") == latest_run)
                .where("counts")
                .drop("run", "counts")
            )

        return cls(*map(read_latest_calls, _CALL_COLUMNS))

    @classmethod
    def from_every_run(cls, spark: SparkSession, call_log: str) -> "RecordedService":
        """Load all calls logged by a `LiveService`, for quota accounting. Call ids sort by run first."""
        logs = (
            _call_log_table(spark, call_log, endpoint).read()
            for endpoint in _CALL_COLUMNS
        )
        return cls(
            *(
                calls.withColumn("call_id", F.struct("run", "call_id")).drop("run")
                for calls in logs
            )
        )

    def dates(self) -> list[date]:
        """Return the execution dates that have channel lookups, oldest first."""
        return sorted(
            row[0]
            for row in self.channels.select("execution_date").distinct().collect()
        )

    def on(self, dates: Sequence[date]) -> "RecordedService":
        """Filter the calls to the given execution dates so that other dates are not read."""
        tables = (self.channels, self.playlists, self.videos)
        return RecordedService(
            *(
                calls.where(F.col("execution_date").isin(list(dates)))
                for calls in tables
            )
        )

    def channel_calls(self, requests: DataFrame) -> DataFrame:
        return self.channels

    def playlist_calls(
        self, requests: DataFrame, cutoff: datetime | None = None
    ) -> DataFrame:
        return self.playlists

    def video_calls(self, requests: DataFrame) -> DataFrame:
        return self.videos


@dataclass(frozen=True)
class LiveService:
    """Calls `fetch` on the executors and logs every attempt to the `call_log` folder.

    Requests are partitioned across `max_concurrency` tasks that each make one call at a time. Keep speculative
    execution disabled, or a slow task would consume its quota twice. A retried task repeats only its own requests.
    """

    fetch: Fetch
    call_log: str
    max_concurrency: int = 8
    sleep: Callable[[float], None] = time.sleep

    def channel_calls(self, requests: DataFrame) -> DataFrame:
        return self._record("channels", requests)

    def playlist_calls(
        self, requests: DataFrame, cutoff: datetime | None = None
    ) -> DataFrame:
        return self._record(
            "playlists",
            requests.withColumn("page_token", F.lit(None).cast("string")),
            cutoff,
        )

    def video_calls(self, requests: DataFrame) -> DataFrame:
        return self._record("videos", requests)

    def _record(
        self, endpoint: str, requests: DataFrame, cutoff: datetime | None = None
    ) -> DataFrame:
        ship_package(requests.sparkSession)
        request_columns = _REQUEST_COLUMNS[endpoint]
        client = _ExecutorClient(self.fetch, self.sleep, endpoint, cutoff)
        calls = (
            requests.select(*request_columns)
            .repartition(self.max_concurrency, *request_columns)
            .dropDuplicates()
            .mapInArrow(
                client.make_calls, to_ddl({**request_columns, **schemas.CALL_RESULT})
            )
            .withColumn("call_id", F.monotonically_increasing_id())
        )
        run_path = f"{self.call_log}/{endpoint}/run={time.time_ns()}"
        log_table = Table(requests.sparkSession, run_path, _CALL_COLUMNS[endpoint])
        log_table.replace(calls)
        return log_table.read()


_REQUEST_COLUMNS: dict[str, Columns] = {
    "channels": schemas.CHANNEL_REQUEST,
    "playlists": schemas.PAGE_REQUEST,
    "videos": schemas.DETAIL_REQUEST,
}
_CALL_COLUMNS: dict[str, Columns] = {
    "channels": schemas.CHANNEL_CALLS,
    "playlists": schemas.PLAYLIST_CALLS,
    "videos": schemas.VIDEO_CALLS,
}


def read_call_stream(spark: SparkSession, call_log: str, endpoint: str) -> DataFrame:
    """Read an endpoint's `LiveService` call log as a streaming DataFrame."""
    return _call_log_table(spark, call_log, endpoint).stream().drop("run")


def _call_log_table(spark: SparkSession, call_log: str, endpoint: str) -> Table:
    return Table(
        spark,
        f"{call_log}/{endpoint}",
        _CALL_COLUMNS[endpoint] | {"run": "bigint"},
        ["run"],
    )


@dataclass(frozen=True)
class _ExecutorClient:
    """Executor-side client that handles pagination and retries for `LiveService`."""

    fetch: Fetch
    sleep: Callable[[float], None]
    endpoint: str
    cutoff: datetime | None

    def make_calls(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([*batch.schema, *_CALL_RESULT_SCHEMA])
            calls = (
                call
                for request in batch.to_pylist()
                for call in self._all_pages(request)
            )
            while chunk := list(islice(calls, _CALLS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, schema)

    def _all_pages(self, request: dict) -> Iterator[dict]:
        seen_tokens = set()
        while True:
            calls = self._attempts(request)
            yield from calls
            token = (
                _get_next_page_token(calls[-1], self.cutoff)
                if "page_token" in request
                else None
            )
            if not token or token in seen_tokens:
                return
            seen_tokens.add(token)
            request = {**request, "page_token": token}

    def _attempts(self, request: dict) -> list[dict]:
        calls = []
        for attempt in range(MAX_ATTEMPTS):
            if attempt:
                self.sleep(
                    min(max(2 ** (attempt - 1), MIN_WAIT_SECONDS), MAX_WAIT_SECONDS)
                )
            called_at = datetime.now(UTC).replace(tzinfo=None)
            try:
                status, body = self.fetch(self.endpoint, request)
            except (TimeoutError, ConnectionError):
                status = body = None
            calls.append(
                {**request, "called_at": called_at, "http_status": status, "body": body}
            )
            if status == HTTP_OK:
                break
        return calls


def _get_next_page_token(call: dict, cutoff: datetime | None) -> str | None:
    """Return the next page token if the call returned a non-empty page with no item older than the cutoff."""
    try:
        page = json.loads(call["body"]) if call["http_status"] == HTTP_OK else None
    except (TypeError, ValueError):
        return None
    if not (
        isinstance(page, dict) and isinstance(page.get("items"), list) and page["items"]
    ):
        return None
    if (
        page.get("nextPageToken") is None
        or cutoff
        and any(_is_before_cutoff(item, cutoff) for item in page["items"])
    ):
        return None
    return str(page["nextPageToken"])


def _is_before_cutoff(item: dict, cutoff: datetime) -> bool:
    try:
        published_at = item["contentDetails"]["videoPublishedAt"]
        return bool(re.fullmatch(TIME_PATTERN, published_at)) and to_naive_utc(
            datetime.fromisoformat(published_at)
        ) < to_naive_utc(cutoff)
    except (KeyError, TypeError, ValueError, OverflowError):
        return False

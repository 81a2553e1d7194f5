"""Tests for extraction against a fake live service."""

import io
from datetime import datetime
from urllib import error, parse

import pytest

from tests.fake_service import FakeService, roster
from tests.frames import assert_same_rows, make_df, to_tuples
from tests.samples import day
from viewledger import schemas
from viewledger.plans import extract
from viewledger.sources import http_fetch, responses
from viewledger.sources.service import LiveService, RecordedService

MANY_VIDEO_IDS = [f"v{number}" for number in range(101)]


def make_live_service(tmp_path, fetch, **options) -> LiveService:
    return LiveService(
        fetch,
        str(tmp_path / "calls"),
        **({"max_concurrency": 2, "sleep": abs} | options),
    )


def test_pagination_stops_at_first_item_older_than_cutoff(spark, tmp_path):
    published = {
        "at": "2026-01-01T00:00:00Z",
        "older": "2025-12-31T23:59:59Z",
        "newer": "2026-06-01T00:00:00Z",
    }
    service = make_live_service(
        tmp_path,
        FakeService(
            {"c": ["undated", "at", "older", "newer", *MANY_VIDEO_IDS]},
            published=published,
        ),
    )
    rosters_df = make_df(spark, schemas.ROSTER_FILES, [("roster", roster("c"))])
    extraction = extract.extract_snapshots(
        rosters_df, service, [day(1)], datetime(2026, 1, 1)
    )
    assert_same_rows(extraction.records.select("video_id"), [("undated",), ("at",)])
    assert RecordedService.from_call_log(spark, service.call_log).playlists.count() == 1
    assert to_tuples(
        extraction.log, "video_count", "records_fetched", "quota_units"
    ) == [(2, 2, 3)]


def test_request_is_attempted_five_times_and_rerun_supersedes_logged_attempts(
    spark, tmp_path
):
    backoff_log = tmp_path / "waits"

    def record_backoff(seconds: float) -> None:
        with backoff_log.open("a") as log_file:
            print(seconds, file=log_file)

    request_df = make_df(spark, schemas.CHANNEL_REQUEST, [(day(1), "c")])
    failed_calls_df = make_live_service(
        tmp_path, FakeService({"c": []}, failures=5), sleep=record_backoff
    ).channel_calls(request_df)
    assert to_tuples(
        responses.resolve_playlists(failed_calls_df), "status", "attempts"
    ) == [("unanswered", 5)]
    assert backoff_log.read_text().split() == ["2", "2", "4", "8"]

    make_live_service(tmp_path, FakeService({"c": []}, failures=4)).channel_calls(
        request_df
    )
    replayed_df = RecordedService.from_call_log(spark, str(tmp_path / "calls")).channels
    assert to_tuples(
        responses.resolve_playlists(replayed_df), "playlist_id", "attempts"
    ) == [("uploads-c", 5)]


def test_max_concurrency_limits_task_count(spark, tmp_path):
    requests_df = make_df(
        spark,
        schemas.CHANNEL_REQUEST,
        [(day(1), channel_id) for channel_id in MANY_VIDEO_IDS],
    ).repartition(8)
    calls_df = make_live_service(
        tmp_path, FakeService({}), max_concurrency=3
    ).channel_calls(requests_df)
    assert (calls_df.count(), len(calls_df.inputFiles())) == (101, 3)


def test_rejects_batch_size_above_fifty(spark):
    with pytest.raises(ValueError, match="1 to 50"):
        responses.build_id_batches(spark.range(0), size=51)


class TestHttpFetch:
    @pytest.fixture
    def fetch(self, monkeypatch):
        # The API key and URL are dummy values; no network request is made.
        monkeypatch.setenv(http_fetch.API_KEY_ENV_VAR, "made-up-key")

        def fetch_with(opener):
            monkeypatch.setattr(http_fetch.request, "urlopen", opener)
            page_request = {
                "execution_date": day(1),
                "playlist_id": "a&b",
                "page_token": None,
            }
            return http_fetch.HttpFetcher("https://videos.example/v3/")(
                "playlists", page_request
            )

        return fetch_with

    def test_encodes_request_as_query_string(self, fetch):
        def echo_url(url: str, timeout: float):
            response = io.BytesIO(url.encode())
            response.status = 200
            return response

        status, url = fetch(echo_url)
        endpoint, _, query = url.partition("?")
        assert (status, endpoint) == (200, "https://videos.example/v3/playlistItems")
        expected = {
            "playlistId": "a&b",
            "part": "contentDetails",
            "maxResults": "50",
            "key": "made-up-key",
        }
        assert dict(parse.parse_qsl(query)) == expected

    def test_http_error_returns_status_and_body(self, fetch):
        def raise_http_error(url: str, timeout: float):
            raise error.HTTPError(
                url, 429, "Too Many Requests", {}, io.BytesIO(b"slow down")
            )

        assert fetch(raise_http_error) == (429, "slow down")

    def test_unreachable_host_raises_connection_error(self, fetch):
        def raise_url_error(url: str, timeout: float):
            raise error.URLError("unreachable")

        with pytest.raises(ConnectionError):
            fetch(raise_url_error)

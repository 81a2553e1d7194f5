"""A fake video API and synthetic call logs covering each failure mode."""

import json
import sys
from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta
from itertools import count

from pyspark import cloudpickle


def roster(*channel_ids: str) -> str:
    return json.dumps(
        {
            "channels": [
                {"channel_id": name, "name": name.title()} for name in channel_ids
            ]
        },
        indent=1,
    )


def lookup_body(playlist_id: str) -> str:
    return json.dumps(
        {"items": [{"contentDetails": {"relatedPlaylists": {"uploads": playlist_id}}}]}
    )


def page_body(
    video_ids: list, next_token: str | None = None, published: dict | None = None
) -> str:
    items = [
        {"videoId": video, "videoPublishedAt": (published or {}).get(video)}
        for video in video_ids
    ]
    return json.dumps(
        {
            "items": [{"contentDetails": item} for item in items],
            "nextPageToken": next_token,
        }
    )


def details_body(video_ids: list, views="100", channel: str = "c1") -> str:
    snippet = {
        "channelId": channel,
        "channelTitle": "One",
        "title": "Title",
        "publishedAt": "2026-09-01T12:00:00Z",
    }
    statistics = {"viewCount": views, "likeCount": "10", "commentCount": "2"}
    return json.dumps(
        {
            "items": [
                {"id": video, "snippet": snippet, "statistics": statistics}
                for video in video_ids
            ]
        }
    )


@dataclass
class FakeService:
    """A fake `fetch` backed by a catalogue of channels and videos. Each request fails `failures` times first."""

    catalogue: dict[str, list[str]]
    failures: int = 0
    published: dict[str, str] = field(default_factory=dict)
    _attempts: dict[str, int] = field(default_factory=dict)

    def __call__(self, endpoint: str, request: dict) -> tuple[int, str]:
        attempt = self._attempts[str(request)] = self._attempts.get(str(request), 0) + 1
        if attempt <= self.failures:
            if attempt % 2:
                raise TimeoutError
            return 503, "{}"
        if endpoint == "channels":
            channel_exists = request["channel_id"] in self.catalogue
            return 200, (
                lookup_body(f"uploads-{request['channel_id']}")
                if channel_exists
                else '{"items": []}'
            )
        if endpoint == "videos":
            return 200, details_body(
                request["video_ids"].split(","),
                str(100 * request["execution_date"].day),
            )
        videos = self.catalogue[request["playlist_id"].removeprefix("uploads-")]
        start = int(request["page_token"] or 0)
        next_token = str(start + 40) if start + 40 < len(videos) else None
        return 200, page_body(videos[start : start + 40], next_token, self.published)


SMALL_SERVICE = FakeService({"c1": ["a", "b"], "c2": ["c"]})


class CallLogBuilder:
    """Builds rows for the three API call log tables, with timestamps one minute apart."""

    def __init__(self):
        self.tables = {
            "channel_responses": [],
            "playlist_responses": [],
            "video_responses": [],
        }
        self._numbers = count()

    def _add(
        self,
        table: str,
        run_date: date,
        request: tuple,
        status: int | None,
        body: str | None,
    ) -> None:
        call_index = next(self._numbers)
        called_at = datetime.combine(run_date, time()) + timedelta(minutes=call_index)
        self.tables[table].append(
            (10**9 + call_index, run_date, *request, called_at, status, body)
        )

    def lookup(
        self, run_date: date, channel: str, body: str | None, status: int | None = 200
    ) -> None:
        self._add("channel_responses", run_date, (channel,), status, body)

    def page(
        self,
        run_date: date,
        playlist: str,
        token: str | None,
        body: str | None,
        status: int | None = 200,
    ) -> None:
        self._add("playlist_responses", run_date, (playlist, token), status, body)

    def details(
        self,
        run_date: date,
        video_ids: list[str],
        body: str | None,
        status: int | None = 200,
    ) -> None:
        self._add("video_responses", run_date, (",".join(video_ids),), status, body)

    def channel(
        self, run_date: date, channel: str, video_ids: list[str], views="100"
    ) -> None:
        """Record all API calls for a channel whose videos fit on one page."""
        self.lookup(run_date, channel, lookup_body(channel))
        self.page(run_date, channel, None, page_body(video_ids))
        self.details(run_date, video_ids, details_body(video_ids, views, channel))


def make_edge_case_extraction(first_date: date, second_date: date) -> dict[str, list]:
    """Build rosters and two days of call logs. Each channel is named after the scenario it covers."""
    calls = CallLogBuilder()
    published = {
        "l1": "2026-01-01T00:00:00Z",
        "l2": "junk",
        "l3": "2026-01-01T01:00:00+02:00",
    }
    for run_date, video_ids in (
        (first_date, ["f1", "f2", "f1"]),
        (second_date, ["f2", "F2"]),
    ):
        calls.channel(run_date, "fine", video_ids)
        calls.channel(run_date, "junk-counter", ["j1"], "1,204")
        for channel, failures in (("fifth-try", 4), ("sixth-try", 5)):
            for status in (None, 403, 429, 500, 503)[:failures]:
                calls.lookup(run_date, channel, None, status)
            calls.channel(run_date, channel, [channel])
        for channel, body in {
            "no-object": "[]",
            "no-items": '{"items": 3}',
            "no-uploads": '{"items": [1]}',
        }.items():
            calls.lookup(run_date, channel, body)
            calls.lookup(run_date, channel, lookup_body("fine"))
        for channel in (
            "loop",
            "cut-short",
            "empty-page",
            "no-id",
            "no-details",
            "no-pages",
        ):
            calls.lookup(run_date, channel, lookup_body(channel))
        calls.page(run_date, "loop", None, page_body(["l1", "l2"], "x", published))
        calls.page(run_date, "loop", "x", page_body(["l3"], "X", published))
        calls.page(run_date, "loop", "X", page_body(["l1"], "x", published))
        calls.page(run_date, "loop", "", page_body(["unreached"]))
        calls.details(
            run_date,
            ["l1", "l2", "l3", "l1"],
            '{"items": [{"id": "l1", "statistics": {"viewCount": 7}}]}',
        )
        calls.page(run_date, "cut-short", None, page_body(["s1"], "never-recorded"))
        calls.page(run_date, "empty-page", None, page_body([], "x"))
        calls.page(run_date, "no-id", None, page_body(["n1", None], ""))
        calls.page(run_date, "no-details", None, page_body(["d1"]))
        calls.page(run_date, "no-first-page", "x", page_body(["p1"]))
        calls.details(run_date, ["d1"], '{"items": [', 200)
        calls.details(run_date, ["stray"], '{"items": [{"ID": "stray"}, null]}')
    channels = sorted({row[2] for row in calls.tables["channel_responses"]})
    rosters = [
        *(roster("fine", channel) for channel in (*channels, "unrecorded")),
        roster("no-details", "no-items"),
        '{"channels": [{"name": "No id"}, 7, {"channel_id": "c0", "name": null, "topic": "odd"}]}',
        *(
            '{"channels": []}',
            '{"channels": null}',
            '{"Channels": [{}]}',
            '{"channels": {}}',
            "[]",
            '{"channels": [',
        ),
    ]
    return {
        **calls.tables,
        "roster_files": [
            (f"odd/{index}.json", body) for index, body in enumerate(rosters)
        ],
    }


# Pickle by value because the fake runs in Spark's Python workers, which cannot import the tests package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

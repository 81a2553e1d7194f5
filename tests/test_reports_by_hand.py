"""Test warehouse reports against hand-computed rows covering ties, nulls, gaps and boundary values."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests.fake_service import CallLogBuilder, lookup_body, page_body, roster
from tests.frames import assert_same_rows, export_tables, make_df, to_tuples
from tests.samples import (
    make_timestamp,
    day,
    file_key,
    make_on_time_rows,
    make_raw_row,
    make_record,
)
from viewledger import catalogue, schemas
from viewledger.plans.model import run_models
from viewledger.warehouse import Warehouse

SEPTEMBER = date(2026, 9, 1)
ROSTER = """{"channels": [
    {"channel_id": "x", "topic": "news"}, {"channel_id": "x", "topic": "Sport"}, {"channel_id": "old"},
    {"channel_id": "unseen", "topic": "news"}]}"""


def make_view_series(
    video_id: str | None, views_by_day: dict[int, int], **fields
) -> list[dict]:
    return [
        make_record(video_id, day_num, count, **fields)
        for day_num, count in views_by_day.items()
    ]


def cumulative_views(gains: dict[int, int]) -> dict[int, int]:
    return {
        day_num: 1000
        + sum(gain for gain_day, gain in gains.items() if gain_day <= day_num)
        for day_num in gains
    }


# Days 1 and 8 are consecutive Tuesdays. On day 8, x gains 30 + 10 views, y gains 40, and "old" has no snapshot.
CHANNELS = make_on_time_rows(
    *make_view_series(
        "a",
        {1: 50, 8: 80},
        likes=8,
        channel_id="x",
        channel_title="B",
        title="Red fox, RED!",
        published_at=f"{day(1)}T23:00:00Z",
        topic_categories=["p", "q", "p", None],
    ),
    *make_view_series(
        "b",
        {1: 10, 8: 20},
        likes=2,
        channel_id="x",
        channel_title="A",
        title="red-hen",
        published_at=f"{day(0)}T05:00:00Z",
        topic_categories=["p"],
    ),
    *make_view_series(
        "c",
        {1: 60, 8: 100},
        likes=1,
        channel_id="y",
        channel_title="A",
        title="the red2 red",
        published_at=None,
    ),
    *make_view_series(
        "d",
        {1: 0},
        channel_id="old",
        channel_title=None,
        published_at=f"{day(-365)}T05:00:00Z",
    ),
    *make_view_series(None, {9: 7}, channel_id=None),
)
SERIES = make_on_time_rows(
    *make_view_series(
        "spike",
        cumulative_views({1: 0, 2: 10, 3: 10, 4: 20, 5: 30, 6: 30, 7: 100, 8: 126}),
        published_at=None,
    ),
    *make_view_series(
        "fade",
        cumulative_views({1: 0, 2: 30, 3: 20, 4: 15, 5: 12, 6: 10, 7: 0}),
        published_at=f"{day(0)}T00:00:00Z",
    ),
    *make_view_series("retitled", {1: 100, 2: 110}, title="Old", published_at=None),
    *make_view_series(
        "retitled", {3: 500, 4: 530, 6: 900}, title="old", published_at=None
    ),
)
GAPS = make_on_time_rows(
    make_record("a", 1, 10, title="One", channel_title="X"),
    make_record("a", 4, 21, title="Two", channel_title="Y"),
    make_record("a", 5, 15, title=None, channel_title=None),
    make_record("a", 6, 22, title="One", channel_title="X"),
)
DECADES = make_on_time_rows(*make_view_series("a", {1: 0, 2: 2**60, 7352: 2**60}))
CHART = make_on_time_rows(
    *(
        row
        for n, video in enumerate("abcdef")
        for row in make_view_series(video, {1: 0, 2: 9 - n // 2})
    ),
    make_record("f", 3, 50),
    make_record("a", 3, 9),
)
LOADS = [
    make_raw_row({"video_id": "a", "snapshot_date": str(day(1)), "view_count": 9}, 1),
    make_raw_row({"video_id": "a", "snapshot_date": str(day(1)), "view_count": "7"}, 4),
    *(
        make_raw_row({"video_id": "b", "snapshot_date": str(day(1))}, 1, hour)
        for hour in (1, 50)
    ),
    make_raw_row("[]", 1, file=2),
]
WEEK = 0.5 ** (1 / 7)

CASES = [
    (
        "channel_scorecard",
        CHANNELS,
        [("x", "A", 2, 40, 100, 10.0, 0.5, 1), ("y", "A", 1, 40, 100, 1.0, 0.5, 1)],
    ),
    (
        "channel_daily_trend",
        CHANNELS,
        [
            *((channel, day(1), 0, 0, 1, 1, None) for channel in ("x", "y", "old")),
            *((channel, day(8), 40, 40, 1, 1, 0) for channel in ("x", "y")),
        ],
    ),
    (
        "weekly_channel_growth",
        CHANNELS,
        [
            ("x", day(0), 2, 0, 0, 0, 60, None),
            ("x", day(7), 2, 40, 0, 0, 100, None),
            ("y", day(0), 1, 0, 0, 0, 60, None),
            ("y", day(7), 1, 40, 0, 0, 100, None),
            ("old", day(0), 1, 0, 0, 0, 0, None),
        ],
    ),
    (
        "roster_topic_rollup",
        CHANNELS,
        [
            ("channel", "Sport", "x", 1, 2, 40, 0, 0),
            ("topic", "Sport", None, 1, 2, 40, 0, 0),
            ("channel", "unassigned", "y", 1, 1, 40, 0, 0),
            ("channel", "unassigned", "old", 1, 1, 0, 0, 0),
            ("topic", "unassigned", None, 2, 2, 40, 0, 0),
            ("total", None, None, 3, 4, 80, 0, 0),
        ],
    ),
    (
        "channel_view_concentration",
        CHANNELS,
        [("x", 2, 100, 0.8, 1, 0.3), ("y", 1, 100, 1.0, 1, 0.0)],
    ),
    (
        "back_catalogue_share",
        CHANNELS,
        [
            ("x", SEPTEMBER, "new", 2, 30, 0.75),
            ("x", SEPTEMBER, "recent", 1, 10, 0.25),
            ("y", SEPTEMBER, "unknown", 1, 40, 1.0),
            ("old", SEPTEMBER, "archive", 1, 0, None),
        ],
    ),
    (
        "publishing_cadence",
        CHANNELS,
        [("x", 2, 42.0, 42.0, 1, 5), ("old", 1, None, None, 7, 5)],
    ),
    (
        "launch_curve",
        CHANNELS,
        [
            ("x", age, 1, views, views, views)
            for age, views in {0: 50.0, 1: 10.0, 7: 80.0, 8: 20.0}.items()
        ],
    ),
    (
        "channel_identity_groups",
        CHANNELS,
        [("x", "x", 2, 2), ("y", "x", 2, 2), ("old", "old", 1, 0)],
    ),
    (
        "trending_videos",
        CHANNELS,
        [
            (1, "c", "y", "the red2 red", 40, 0, 40),
            (2, "a", "x", "Red fox, RED!", 30, 0, 30),
            (3, "b", "x", "red-hen", 10, 0, 10),
        ],
    ),
    (
        "engagement_peer_rank",
        CHANNELS,
        [
            ("a", "x", 10.0, 2, 0.0, 0.0),
            ("b", "x", 10.0, 2, 0.0, 0.0),
            ("c", "y", 1.0, 3, None, None),
        ],
    ),
    (
        "topic_category_performance",
        CHANNELS,
        [
            (day(1), "p", 2, 1, 0, 0.0),
            (day(1), "q", 1, 1, 0, 0.0),
            (day(1), None, 2, 2, 0, 0.0),
            (day(8), "p", 2, 1, 40, 25.0),
            (day(8), "q", 1, 1, 30, 15.0),
            (day(8), None, 1, 1, 40, 40.0),
        ],
    ),
    ("title_term_performance", CHANNELS, [("red", 3, 2, 80, 80.0)]),
    (
        "roster_coverage",
        CHANNELS,
        [
            ("x", 2, 2, day(8), "current"),
            ("y", 0, 1, day(8), "unlisted"),
            ("old", 1, 1, day(1), "stale"),
            ("unseen", 1, 0, None, "never_loaded"),
        ],
    ),
    ("view_spikes", SERIES, [("spike", day(8), "c1", 126, 6, 25.0)]),
    ("view_decay_fit", SERIES, [("fade", 5, 60.0, 1.0, 1.0)]),
    (
        "retitle_impact",
        SERIES,
        [("retitled", day(3), "Old", "old", 1, 10.0, 1, 30.0, 3.0)],
    ),
    (
        "gap_filled_daily_views",
        GAPS,
        [
            ("a", day(n), n not in (2, 3), views)
            for n, views in enumerate([0, 3, 4, 4, 0, 7], start=1)
        ],
    ),
    (
        "smoothed_view_velocity",
        GAPS,
        [
            ("a", day(4), 3, 11 / 3),
            ("a", day(5), 1, 11 / 3 * WEEK),
            ("a", day(6), 1, 11 / 3 * WEEK**2 + 7 * (1 - WEEK)),
        ],
    ),
    (
        "video_title_history",
        GAPS,
        [
            ("a", 1, "One", "c1", day(1), day(4), 1),
            ("a", 2, "Two", "c1", day(4), day(6), 1),
            ("a", 3, "One", "c1", day(6), None, 1),
        ],
    ),
    (
        "channel_title_history",
        GAPS,
        [
            ("c1", 1, "X", day(1), day(4), 0),
            ("c1", 2, "Y", day(4), day(6), 11),
            ("c1", 3, "X", day(6), None, 7),
        ],
    ),
    (
        "channel_day_coverage",
        GAPS,
        [
            ("c1", day(n), observed, 1 - observed, float(observed))
            for n, observed in enumerate([1, 0, 0, 1, 1, 1], start=1)
        ],
    ),
    ("delta_reconciliation", GAPS, [("a", 4, 10, 22, 18, 1, 6, day(5))]),
    (
        "top_videos_per_channel",
        CHART,
        [
            *(
                ("c1", day(2), n + 1, video, f"Video {video}", 9 - n // 2, None)
                for n, video in enumerate("abcde")
            ),
            ("c1", day(3), 1, "f", "Video f", 43, 6),
        ],
    ),
    (
        "load_summary",
        LOADS,
        [
            (day(1), make_timestamp(1), 2, 0, 3, "SUCCESS"),
            (day(1), make_timestamp(1, 50), 1, 1, 1, "SUCCESS"),
            (day(4), make_timestamp(4), 1, 0, 1, "SUCCESS"),
        ],
    ),
    (
        "payload_schema_drift",
        LOADS,
        [
            *(
                (day(n), name, "string", row_count, 1.0, day(1))
                for n, row_count in {1: 3, 4: 1}.items()
                for name in ("video_id", "snapshot_date")
            ),
            (day(1), "view_count", "number", 1, 1 / 3, day(1)),
            (day(4), "view_count", "string", 1, 1.0, day(4)),
        ],
    ),
    ("restatement_audit", LOADS, [("a", day(1), 2, 2, 2, 7, 9, 7, file_key(4))]),
    ("late_arrival_profile", LOADS, [(0, 1, 0, 0.5), (3, 1, 1, 1.0)]),
]


def build_warehouse(spark, raw_rows: list[tuple]) -> Warehouse:
    warehouse = Warehouse(spark, history=make_df(spark, schemas.RAW, raw_rows))
    run_models(warehouse)
    return warehouse


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    roster_path = tmp_path_factory.mktemp("rosters") / "roster.json"
    roster_path.write_text(ROSTER)
    histories = {id(raw): raw for _, raw, _ in CASES}
    with ThreadPoolExecutor(4) as pool:
        warehouses = dict(
            zip(
                histories,
                pool.map(lambda raw: build_warehouse(spark, raw), histories.values()),
            )
        )
    return lambda name, raw: catalogue.run_report(
        warehouses[id(raw)], name, str(roster_path)
    )


@pytest.mark.parametrize(
    "name, raw, expected", CASES, ids=[name for name, _, _ in CASES]
)
def test_report_returns_expected_rows(report, name, raw, expected):
    assert_same_rows(report(name, raw), expected)


@pytest.mark.parametrize(
    "name", sorted(set(catalogue.REPORTS) - {name for name, _, _ in CASES})
)
def test_remaining_reports_match_queries_on_raw_rows(spark, report, tmp_path, name):
    tables_dir = export_tables(tmp_path, raw_videos=CHANNELS)
    assert_same_rows(report(name, CHANNELS), catalogue.QUERIES[name](spark, tables_dir))


def test_smoothing_does_not_underflow_across_twenty_year_gap(spark, tmp_path):
    smoothed_df = catalogue.QUERIES["smoothed_view_velocity"](
        spark, export_tables(tmp_path, raw_videos=DECADES)
    )
    assert sorted(to_tuples(smoothed_df, "smoothed_views")) == [
        (2.0**-990,),
        (2.0**60,),
    ]


def test_discovery_counts_duplicates_and_distinguishes_empty_from_unknown_playlists(
    spark, tmp_path
):
    calls = CallLogBuilder()
    calls.channel(day(1), "repeats", ["a", "a", "A"])
    for channel, page in {
        "empty": page_body([]),
        "broken": page_body(["b"], "never-recorded"),
    }.items():
        calls.lookup(day(1), channel, lookup_body(channel))
        calls.page(day(1), channel, None, page)
    rosters = [
        ("roster.json", roster("repeats", "repeats", "empty", "broken", "unrecorded"))
    ]
    tables_dir = export_tables(tmp_path, roster_files=rosters, **calls.tables)
    counts_df = catalogue.QUERIES["channel_discovery_counts"](spark, tables_dir)
    expected = [
        ("repeats", 3, 2),
        ("empty", 0, 0),
        ("broken", None, None),
        ("unrecorded", None, None),
    ]
    assert_same_rows(
        counts_df.select("channel_id", "video_count", "distinct_videos"), expected
    )

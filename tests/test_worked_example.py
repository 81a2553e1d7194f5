"""Test the fact table, dimensions and reports against hand-computed results for three videos."""

import random

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.frames import assert_same_rows, export_tables, make_df, to_tuples
from tests.samples import ABSENT, make_timestamp, day, make_raw_row, make_record
from viewledger import schemas
from viewledger.dataset import Dataset
from viewledger.functions.measures import surrogate_key
from viewledger.models.metrics import with_engagement_rate
from viewledger.quality import checks, freshness
from viewledger.reports import star

SECOND_CHANNEL = {"channel_id": "c2", "channel_title": "Two"}
RAW = [
    make_raw_row(make_record("a", 1, 100, 10, 2, title="A"), 1),
    make_raw_row(make_record("a", 2, 140, 11, 2, title="A"), 2),
    make_raw_row(make_record("a", 2, 150, 12, 3, title="A"), 2, hour=2),
    make_raw_row(make_record("a", 3, 120, 12, 1, title="A"), 3),
    make_raw_row(make_record("a", 6, 640, 20, 3, title="Anew", channel_title="Uno"), 6),
    make_raw_row(
        make_record("b", 5, ABSENT, ABSENT, ABSENT, title="B", **SECOND_CHANNEL), 5
    ),
    make_raw_row(
        make_record("b", 6, 3_000_000_000, 30_000, 0, title="B", **SECOND_CHANNEL), 6
    ),
    make_raw_row(make_record("c", 6, 0, 1, 0, title="C", **SECOND_CHANNEL), 6),
]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> Dataset:
    return Dataset(
        spark, export_tables(tmp_path_factory.mktemp("tables"), raw_videos=RAW)
    )


def test_gains_span_gaps_and_are_zero_on_first_snapshot_or_counter_decrease(data):
    assert_same_rows(
        data.fact.select(*schemas.SNAPSHOT_KEY, *schemas.GAINS, "engagement_rate_pct"),
        [
            ("a", day(1), 0, 0, 0, 12.0),
            ("a", day(2), 50, 2, 1, 10.0),
            ("a", day(3), 0, 0, 0, 10.8333),
            ("a", day(6), 520, 8, 2, 3.5938),
            ("b", day(5), 0, 0, 0, None),
            ("b", day(6), 3_000_000_000, 30_000, 0, 0.001),
            ("c", day(6), 0, 0, 0, None),
        ],
    )


def test_dim_videos_keeps_latest_title_and_dim_channels_keeps_all_titles(data):
    assert_same_rows(
        data.dim_videos.select("video_id", "video_title", "metadata_last_updated_date"),
        [("a", "Anew", day(6)), ("b", "B", day(6)), ("c", "C", day(6))],
    )
    assert_same_rows(
        data.dim_channels.select(
            "channel_id", "channel_title", "total_tracked_videos", "last_telemetry_date"
        ),
        [("c1", "One", 1, day(3)), ("c1", "Uno", 1, day(6)), ("c2", "Two", 2, day(6))],
    )


def test_star_reports_list_renamed_channel_under_each_title(data):
    top_videos_df = star.top_videos_by_velocity(
        data.fact, data.dim_videos, data.dim_channels
    )
    assert to_tuples(top_videos_df, "video_title", "channel_title", "daily_views") == [
        ("B", "Two", 3_000_000_000),
        ("Anew", "One", 520),
        ("Anew", "Uno", 520),
        ("C", "Two", 0),
    ]
    assert to_tuples(star.channel_engagement(data.fact, data.dim_channels)) == [
        ("Two", 2, 3_000_000_000, 0.001, 3_000_000_000),
        ("One", 1, 520, 3.594, 640),
        ("Uno", 1, 520, 3.594, 640),
    ]


def test_valid_or_empty_marts_pass_all_quality_checks(data):
    for fact_df in (data.fact, data.fact.limit(0)):
        results_df = checks.quality_gate(
            fact_df, data.dim_videos, data.dim_channels, day(6)
        )
        assert to_tuples(results_df, "failures", "passed") == [(0, True)] * 9


def test_each_quality_check_counts_its_violations(spark, data):
    valid_row = dict(
        video_id="a",
        channel_id="c1",
        snapshot_date=day(6),
        daily_views=0,
        cumulative_views=0,
    )
    violations = [
        *({name: None} for name in checks.REQUIRED_KEYS),
        *[{"performance_pk": "thrice"}] * 3,
        *[{"video_id": "A"}] * 2,
        {"channel_id": ""},
        {"daily_views": -1},
        {"cumulative_views": -1, "snapshot_date": day(7)},
    ]
    fact_df = make_df(
        spark,
        schemas.FACT,
        [
            {"performance_pk": str(n)} | valid_row | violation
            for n, violation in enumerate(violations)
        ],
    )
    results_df = checks.quality_gate(
        fact_df, data.dim_videos, data.dim_channels, day(6)
    )
    assert dict(to_tuples(results_df, "check_name", "failures")) == {
        **{f"not_null_{name}": 1 for name in checks.REQUIRED_KEYS},
        "unique_performance_pk": 1,
        "relationships_video_id": 2,
        "relationships_channel_id": 1,
        "non_negative_views": 2,
        "snapshot_date_not_future": 1,
    }


@pytest.mark.parametrize(
    "hours, status",
    [(24, "pass"), (24.5, "warn"), (48, "warn"), (48.01, "error"), (-999, "error")],
)
def test_freshness_status_escalates_only_above_each_threshold(data, hours, status):
    assert to_tuples(
        freshness.source_freshness(data.raw, make_timestamp(6, 1 + hours)), "status"
    ) == [(status,)]


def test_surrogate_key_is_md5_of_video_id_and_date(spark):
    key_df = spark.range(1).select(surrogate_key(F.lit("vid_1"), F.lit(day(6))))
    assert to_tuples(key_df) == [("e670969369c05f2785ff7630085ac98b",)]


def test_engagement_rate_rounds_half_away_from_zero_at_any_magnitude(spark):
    rng = random.Random(1)
    edge_values = [
        0,
        1,
        -1,
        23,
        -23,
        640,
        -640,
        2_000_000,
        10**12 - 1,
        10**12,
        2**63 - 1,
        -(2**63),
    ]
    counters = [
        (views, likes, comments)
        for views in edge_values
        for likes in edge_values
        for comments in (0, likes)
    ]
    counters += [
        (rng.choice([640, 3200, 16_000]), rng.randrange(999), rng.randrange(9))
        for _ in range(500)
    ]

    rates_df = with_engagement_rate(
        make_df(spark, dict.fromkeys(schemas.COUNTERS, "bigint"), counters)
    )
    for views, likes, comments, rate in to_tuples(rates_df):
        expected = brute_force.expected_engagement_rate(views, likes + comments)
        assert rate == (
            None if expected is None else pytest.approx(expected, rel=1e-15, abs=0)
        )

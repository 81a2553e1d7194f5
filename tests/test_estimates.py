"""Tests that compare sketch estimates and channel similarity search with exact results."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import brute_force
from tests.frames import export_tables, make_df, to_tuples
from tests.samples import (
    make_edge_case_history,
    make_on_time_rows,
    make_raw_row,
    make_record,
)
from viewledger import schemas
from viewledger.operators.neighbours import nearest_neighbours
from viewledger.reports import queries, sketches


@pytest.fixture(scope="module")
def raw() -> list[tuple]:
    """Return edge-case rows plus rows for 3,000 videos, skewed so that a third belong to one channel."""
    rng, records = random.Random(3), []
    for video in range(3_000):
        channel = "large" if video % 3 == 0 else f"small{rng.randrange(40)}"
        views = 0
        topics = [f"t{rng.randrange(60)}" for _ in range(rng.randrange(3))]
        for number in sorted(rng.sample(range(24, 35), 4)):
            views += int(rng.paretovariate(0.7)) - 1
            records.append(
                make_record(
                    f"v{video}",
                    number,
                    views,
                    channel_id=channel,
                    topic_categories=topics,
                )
            )
    return make_edge_case_history() + make_on_time_rows(*records)


@pytest.fixture(scope="module")
def tables(tmp_path_factory, raw) -> str:
    return export_tables(tmp_path_factory.mktemp("tables"), raw_videos=raw)


@pytest.fixture(scope="module")
def facts(raw) -> list[brute_force.Fact]:
    return [row for key, row in brute_force.fact(raw).items() if None not in key]


def test_weekly_active_video_estimates_are_within_five_percent(spark, tables, facts):
    active = defaultdict(set)
    for row in facts:
        if row.channel_id is not None and row.daily_views > 0:
            active[row.channel_id, row.snapshot_date].add(row.video_id)
            active[None, row.snapshot_date].add(row.video_id)

    estimates = to_tuples(queries.approx_active_videos(spark, tables))
    assert Counter(row[:2] for row in estimates) == Counter(list(active))
    for channel, end_date, estimate in estimates:
        daily_ids = [
            ids
            for (channel_id, date), ids in active.items()
            if channel_id == channel and 0 <= (end_date - date).days < 7
        ]
        assert estimate == pytest.approx(len(set().union(*daily_ids)), rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_error_bound(
    spark, tables, facts
):
    estimates = to_tuples(queries.approx_daily_view_quantiles(spark, tables))
    assert {row[0] for row in estimates} == {
        None,
        *(row.snapshot_date for row in facts),
    }
    for snapshot_date, count, *quantiles, max_views in estimates:
        values = [
            row.daily_views
            for row in facts
            if snapshot_date in (None, row.snapshot_date)
        ]
        assert (count, max_views) == (len(values), max(values))
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (probability + 0.002) * count + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (probability - 0.002) * count - 1
            )


def test_finds_heavy_hitters_when_channel_cardinality_exceeds_sketch_size(spark):
    counts = {"a third": 20_000, "": 600, "just heavy": 300, "just light": 239}
    payloads = [
        {"channel_id": channel, "view_count": "n/a"}
        for channel in Counter(counts).elements()
    ]
    payloads += [
        {"channel_id": None},
        {"Channel_Id": "a third"},
        "[]",
        '{"channel_id": "cut off"',
    ] * 500
    payloads += [{"channel_id": f"single{n}"} for n in range(60_000 - len(payloads))]
    random.Random(1).shuffle(payloads)

    actual = to_tuples(
        sketches.heavy_channels(
            make_df(spark, schemas.RAW, [make_raw_row(row, 1) for row in payloads])
        )
    )
    assert sorted(row[0] for row in actual) == ["", "a third", "just heavy"]
    for channel, estimate, total in actual:
        assert (estimate, total) == (pytest.approx(counts[channel], abs=60), 60_000)


@pytest.mark.parametrize("payloads", [[], ["null", {}]], ids=["no rows", "no channels"])
def test_table_without_channels_has_no_heavy_hitters(spark, payloads):
    assert (
        sketches.heavy_channels(
            make_df(spark, schemas.RAW, [make_raw_row(row, 1) for row in payloads])
        ).collect()
        == []
    )


def test_similar_channels_are_top_five_by_cosine_similarity(spark, tables, raw):
    valid_rows = [
        row
        for key, row in brute_force.staged(raw).items()
        if None not in (*key, row.channel_id)
    ]
    profiles = defaultdict(Counter)
    for row in {
        row.video_id: row
        for row in sorted(valid_rows, key=lambda row: row.snapshot_date)
    }.values():
        for topic in set(row.topic_categories or []) - {None}:
            profiles[row.channel_id][topic] += 1

    def cosine(left: str, right: str) -> float:
        dot_product = sum(
            count * profiles[right][topic] for topic, count in profiles[left].items()
        )
        return (
            dot_product
            / math.hypot(*profiles[left].values())
            / math.hypot(*profiles[right].values())
        )

    actual = sorted(to_tuples(queries.similar_channels(spark, tables)))
    assert [row[3] for row in actual] == pytest.approx(
        [cosine(channel, peer) for channel, _, peer, _ in actual]
    )
    for channel in profiles:
        expected = sorted(
            filter(
                None, (cosine(channel, peer) for peer in profiles if peer != channel)
            ),
            reverse=True,
        )
        assert [row[3] for row in actual if row[0] == channel] == pytest.approx(
            expected[:5]
        )


def test_neighbours_are_near_optimal_when_thousands_of_channels_share_a_category(spark):
    rng = np.random.default_rng(8)
    vectors = rng.integers(1, 20, (5_000, 40)) * (
        rng.random((5_000, 40)) < [1, 0.5, *[0.08] * 38]
    )
    vectors[:1_500] = vectors[0]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    optimal_sums = np.partition(
        unit_vectors @ unit_vectors.T - np.eye(len(unit_vectors)), -5
    )[:, -5:].sum(axis=1)
    entries = [
        (str(row), str(column), int(vectors[row, column]))
        for row, column in zip(*vectors.nonzero())
    ]

    actual_sums = np.zeros(len(unit_vectors))
    profiles_df = make_df(
        spark, {"id": "string", "feature": "string", "value": "bigint"}, entries
    )
    for channel, similarity in to_tuples(
        nearest_neighbours(profiles_df, 5), "id", "similarity"
    ):
        actual_sums[int(channel)] += similarity
    assert np.all(
        (0.95 * optimal_sums <= actual_sums) & (actual_sums <= optimal_sums + 1e-9)
    )

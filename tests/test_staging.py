"""Test raw payload parsing and deduplication. The malformed payloads are synthetic."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException

from tests import brute_force
from tests.frames import assert_same_rows, make_df, to_tuples
from tests.samples import (
    ABSENT,
    make_timestamp,
    make_edge_case_history,
    day,
    make_raw_row,
    make_record,
)
from viewledger import schemas
from viewledger.models import staging
from viewledger.models.metrics import daily_metrics
from viewledger.quality.loads import schema_drift
from viewledger.sources.responses import resolve_playlists
from viewledger.sources.roster import parse_roster_entries

JSON_INJECTION_PAYLOADS = [
    '{"video_id":"a"},null],"x":[1',
    '{}],"elements":[{},{"video_id":"a"}',
    '{"channels":[]},null]',
]

PAYLOADS_BY_REJECT_REASON = {
    "not_object": [
        *("null", "7", '""', '"{}"', "[{}]"),
        *("", " ", "{", "{} junk", "{}{}", "{},{}", "{'a': 1}", '{"a": NaN}'),
        *JSON_INJECTION_PAYLOADS,
    ],
    "bad_counter": [
        *(
            {"view_count": value}
            for value in ("n/a", "1,204", "", " 7", "7\n", 1.5, True, [1], 2**63)
        ),
        {"like_count": {}, "snapshot_date": "junk"},
    ],
    "bad_date": [
        *(
            {"snapshot_date": value}
            for value in (
                "2026-02-30",
                "2026-9-1",
                "2026-09-01T00:00:00",
                20260901,
                "today",
            )
        ),
        {"snapshot_date": "", "extracted_at": "junk"},
    ],
    "bad_time": [
        *(
            {"published_at": value}
            for value in (
                "2026-09-01",
                "2026-09-01 12:00:00",
                "2026-09-01T25:00:00Z",
                0,
            )
        ),
        {"extracted_at": "2026-09-01T12:00:00+25:00"},
    ],
    None: [
        {},
        " {} ",
        {"video_id": None, "view_count": -1},
        {"View_Count": "n/a"},
        {"view_count": str(2**63 - 1)},
    ],
}


def raw(spark, *payloads):
    return make_df(
        spark, schemas.RAW, [make_raw_row(payload, 1) for payload in payloads]
    )


def test_each_row_is_parsed_or_rejected_with_first_matching_reason(spark):
    cases = [
        (make_raw_row(payload, 1)[0], reason)
        for reason, payloads in PAYLOADS_BY_REJECT_REASON.items()
        for payload in payloads
    ]
    raw_df = raw(spark, *(text for text, _ in cases))

    assert_same_rows(
        staging.get_rejected_rows(raw_df).select("raw_payload", "reason"),
        [case for case in cases if case[1]],
    )
    assert staging.parse_raw_rows(raw_df).count() == len(
        PAYLOADS_BY_REJECT_REASON[None]
    )


def test_parsers_reject_json_with_malformed_trailing_content(spark):
    assert schema_drift(raw(spark, *JSON_INJECTION_PAYLOADS)).isEmpty()
    rosters_df = make_df(
        spark, schemas.ROSTER_FILES, [(text, text) for text in JSON_INJECTION_PAYLOADS]
    )
    assert (
        to_tuples(parse_roster_entries(rosters_df), "problem") == [("unreadable",)] * 3
    )
    calls_df = make_df(
        spark,
        schemas.CHANNEL_CALLS,
        [
            (1, day(1), text, make_timestamp(1), 200, text)
            for text in JSON_INJECTION_PAYLOADS
        ],
    )
    assert to_tuples(resolve_playlists(calls_df), "status") == [("unanswered",)] * 3


def test_gain_is_zero_on_bigint_overflow(spark):
    metrics_df = daily_metrics(
        staging.build_staging(
            raw(spark, make_record("a", 1, -1), make_record("a", 2, 2**63 - 1))
        )
    )
    assert to_tuples(metrics_df, "daily_views") == [(0,), (0,)]


def test_strict_mode_raises_with_file_name_on_invalid_row(spark):
    assert staging.parse_raw_rows(raw(spark, {}), strict=True).count() == 1
    with pytest.raises(PySparkException, match="payload_1.json.gz: bad_counter"):
        staging.parse_raw_rows(
            raw(spark, {}, {"view_count": "n/a"}), strict=True
        ).collect()


def test_parsing_casts_fields_and_preserves_text(spark):
    payload = make_record(
        " A\\b\n",
        1,
        "3000000000",
        None,
        ABSENT,
        title=42,
        description={"a": [True]},
        published_at="2026-08-01T23:30:00.25-05:00",
        extracted_at="2026-09-01T01:00:00+02:00",
        topic_categories=["b", "a", "b", None],
        unknown="ignored",
    )
    (row,) = staging.parse_raw_rows(raw(spark, payload)).toArrow().to_pylist()

    assert (row["video_id"], row["video_title"]) == (" A\\b\n", "42")
    assert json.loads(row["video_description"]) == {"a": [True]}
    assert [row[name] for name in schemas.COUNTERS] == [3_000_000_000, 0, 0]
    assert row["published_at"] == datetime(2026, 8, 1, 23, 30, 0, 250_000)
    assert row["extracted_at"] == datetime(2026, 8, 31, 23, tzinfo=UTC)
    assert row["topic_categories"] == ["b", "a", "b", None]


def test_duplicate_json_keys_use_last_value_and_topics_must_be_an_array(spark):
    payload = '{"view_count": "n/a", "view_count": 5, "title": "x", "title": null, "topic_categories": "[]"}'
    parsed_df = staging.parse_raw_rows(raw(spark, payload))
    assert to_tuples(parsed_df, "view_count", "video_title", "topic_categories") == [
        (5, None, None)
    ]


def test_non_array_topics_become_null_without_affecting_other_fields(spark):
    non_array_values = ["", "a", 7, True, {"a": ["b"]}, {}, None]
    parsed_df = staging.parse_raw_rows(
        raw(
            spark,
            *(
                make_record("a", 1, 5, topic_categories=value)
                for value in non_array_values
            ),
        )
    )
    assert to_tuples(parsed_df, "topic_categories", "snapshot_date") == [
        (None, day(1))
    ] * len(non_array_values)


def test_deduplication_keeps_latest_load_and_applies_tiebreakers_in_order(spark):
    later_extracted_at = "2026-09-01T05:00:00Z"
    rows = [
        make_raw_row(make_record("load", 1, 9, extracted_at=later_extracted_at), 1),
        make_raw_row(make_record("load", 1, 1, title=None), 2),
        make_raw_row(make_record("extraction", 1, 9, extracted_at=None), 1, file=2),
        make_raw_row(make_record("extraction", 1, 1), 1),
        make_raw_row(make_record("file", 1, 9), 1),
        make_raw_row(make_record("file", 1, 1), 1, file=2),
        make_raw_row(make_record("text", 1, 9, description="Z"), 1),
        make_raw_row(make_record("text", 1, 1, description="a"), 1),
    ]
    staged_df = staging.build_staging(make_df(spark, schemas.RAW, rows))
    assert_same_rows(
        staged_df.select("video_id", "snapshot_date", "view_count"),
        [(video, day(1), 1) for video in ("load", "extraction", "file", "text")],
    )


def test_staging_is_invariant_to_row_order_partitioning_and_exact_duplicates(spark):
    history = make_edge_case_history()
    staged_df = staging.build_staging(
        make_df(spark, schemas.RAW, history[::-1] + history[::3]).repartition(5)
    )
    actual = {
        (row.video_id, row.snapshot_date): row
        for row in map(brute_force.Staged._make, to_tuples(staged_df))
    }
    assert actual == brute_force.staged(history)

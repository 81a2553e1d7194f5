"""Test streaming jobs across micro-batches, including corrections, restarts and mid-batch failures."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.fake_service import details_body, page_body
from tests.frames import assert_same_rows, read_visible_files, make_df, to_tuples
from tests.samples import (
    make_timestamp,
    day,
    make_on_time_rows,
    make_raw_row,
    make_record,
)
from viewledger import schemas
from viewledger.operators import revisions
from viewledger.plans import model
from viewledger.storage import Table
from viewledger.streaming import milestones, models, monitors
from viewledger.warehouse import Warehouse


def append_to_source(source: Table, rows: list[tuple]) -> None:
    make_df(source.spark, source.columns, rows).coalesce(1).write.mode(
        "append"
    ).parquet(source.path)


def lose_storage(*_) -> None:
    raise OSError("Storage is gone")


def test_correction_updates_next_snapshot_and_leaderboard_after_crash(
    warehouse, monkeypatch
):
    source = warehouse.table("inbox", schemas.RAW)
    initial_rows = make_on_time_rows(
        *(
            make_record(f"v{n}", day_num, n * day_num)
            for n in range(1, 7)
            for day_num in (1, 40)
        )
    )
    correction_rows = [
        make_raw_row(make_record("v6", 35, 239), 41),
        make_raw_row(make_record("v5", 40, 0), 40, hour=0),
    ]
    append_to_source(source, initial_rows)
    models.start_leaderboard(warehouse, source.stream()).awaitTermination()
    assert_same_rows(warehouse.facts(), brute_force.fact(initial_rows).values())

    append_to_source(source, correction_rows)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(models, "stamped", lose_storage)
        models.start_leaderboard(warehouse, source.stream()).awaitTermination()
    models.start_leaderboard(warehouse, source.stream()).awaitTermination()

    assert_same_rows(
        warehouse.facts(), brute_force.fact(initial_rows + correction_rows).values()
    )
    leaderboard = to_tuples(
        models.leaderboard_table(warehouse).read(), "snapshot_date", "place", "video_id"
    )
    assert [
        video
        for snapshot_date, _, video in sorted(leaderboard)
        if snapshot_date == day(40)
    ] == ["v5", "v4", "v3", "v2", "v1"]


def test_late_row_does_not_rewrite_partitions_until_compaction(spark, tmp_path):
    history = make_on_time_rows(
        *(
            make_record(f"v{n}", day_num, n * day_num)
            for n in range(1, 7)
            for day_num in (1, 29, 40)
        )
    )
    late_rows = [make_raw_row(make_record("v1", 30, 35), 41)]
    warehouse = Warehouse(spark, str(tmp_path), make_df(spark, schemas.RAW, history))
    model.run_models(warehouse)
    model.run_models(warehouse)
    tables = warehouse.staging, warehouse.month_ends, warehouse.fact
    files_before = [read_visible_files(table.path) for table in tables]

    source = warehouse.table("inbox", schemas.RAW)
    append_to_source(source, late_rows)
    models.start_fact(warehouse, source.stream()).awaitTermination()
    assert [read_visible_files(table.path) for table in tables] == files_before
    assert spark.read.parquet(f"{warehouse.fact.path}.revisions").count() == 2
    assert_same_rows(warehouse.facts(), brute_force.fact(history + late_rows).values())

    model.run_models(warehouse)
    assert warehouse.staging.revisions() == warehouse.fact.revisions() == []
    assert_same_rows(warehouse.facts(), brute_force.fact(history + late_rows).values())


def test_backlog_is_fully_processed_across_micro_batches(warehouse, monkeypatch):
    monkeypatch.setattr(revisions, "REVISIONS_PER_FOLD", 2)
    source = warehouse.table("inbox", schemas.RAW)
    rows = [
        make_raw_row(make_record(None, 1, views, snapshot_date=None), load_day)
        for views, load_day in ((5, 3), (6, 1), (7, 2))
    ]
    for row in rows:
        append_to_source(source, [row])
    query = models.start_staging(warehouse, source.stream(batch_bytes=1))
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1]
    assert len(warehouse.staging.revisions()) == 1
    assert_same_rows(warehouse.staging.read(), brute_force.staged(rows).values())


def test_out_of_order_observations_add_and_update_milestones(warehouse):
    source = warehouse.table("inbox", schemas.RAW)

    def ingest_and_get_milestones(*records: dict) -> list[tuple]:
        append_to_source(source, make_on_time_rows(*records))
        milestones.start_milestones(warehouse, source.stream()).awaitTermination()
        return sorted(
            to_tuples(milestones.milestones(warehouse), "milestone", "view_count")
        )

    assert ingest_and_get_milestones(
        make_record("a", 3, 2_000), make_record("a", 5, 20_000)
    ) == [(10_000, 20_000)]
    assert ingest_and_get_milestones(
        make_record("a", 1, 999), make_record("a", 4, 10_000)
    ) == [(1_000, 2_000), (10_000, 10_000)]

    same_day_record = make_record("a", 3, 1_500, extracted_at=f"{day(3)}T00:10:00Z")
    assert ingest_and_get_milestones(
        same_day_record, make_record("a", 4, 10_000), make_record("a", 9, 30_000)
    ) == [(1_000, 1_500), (10_000, 10_000)]
    milestones.milestone_table(warehouse).fold()
    assert ingest_and_get_milestones(make_record("a", 0, 5_000)) == [(10_000, 10_000)]


def test_inactive_channel_becomes_stale_when_only_invalid_rows_arrive(warehouse):
    source = warehouse.table("inbox", schemas.RAW)
    for rows, status in (
        (make_on_time_rows(make_record("a", 1, 1)), "pass"),
        ([make_raw_row("[]", 2, hour=1.5)], "warn"),
    ):
        append_to_source(source, rows)
        monitors.start_channel_freshness(warehouse, source.stream()).awaitTermination()
        assert to_tuples(
            monitors.channel_freshness(warehouse), "rows_received", "status"
        ) == [(1, status)]


def test_details_match_within_30_minutes_after_listing_by_event_time(warehouse):
    pages = warehouse.table("pages", schemas.PLAYLIST_CALLS)
    details = warehouse.table("details", schemas.VIDEO_CALLS)
    listed_at = make_timestamp(1, 1.25)
    microsecond = timedelta(microseconds=1)
    max_delay = timedelta(minutes=30)
    delays = {
        "too early": -microsecond,
        "at once": 0 * microsecond,
        "just in time": max_delay,
        "too late": max_delay + microsecond,
    }

    def run_and_get_unhydrated_ids() -> set[str]:
        monitors.start_hydration_watch(
            warehouse, pages.stream(), details.stream()
        ).awaitTermination()
        return {
            video
            for (video,) in to_tuples(
                monitors.get_unhydrated_videos(warehouse), "video_id"
            )
        }

    append_to_source(
        pages, [(1, day(1), "p", None, listed_at, 200, page_body(list(delays)))]
    )
    assert run_and_get_unhydrated_ids() == set(delays)
    append_to_source(
        details,
        [
            (1, day(1), video, listed_at + delay, 200, details_body([video]))
            for video, delay in delays.items()
        ],
    )
    assert run_and_get_unhydrated_ids() == {"too early", "too late"}

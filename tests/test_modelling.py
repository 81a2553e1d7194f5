"""Tests for the modelling job on a persisted warehouse: incremental merges, partition rewrites and recovery."""

from datetime import date

import pytest

from tests import brute_force
from tests.frames import (
    assert_same_rows,
    changed_partitions,
    export_tables,
    read_visible_files,
    make_df,
    local_path,
    to_tuples,
)
from tests.samples import (
    make_timestamp,
    make_edge_case_history,
    day,
    make_on_time_rows,
    make_raw_row,
    make_record,
)
from viewledger import schemas
from viewledger.models import marts, staging
from viewledger.models.merge_replay import replay_daily_merges
from viewledger.operators.merge import DuplicateKeyError, upsert
from viewledger.plans import model, stage, upkeep
from viewledger.streaming.models import start_staging
from viewledger.warehouse import MissingHistoryError, Warehouse


def reopen_with_raw(
    warehouse: Warehouse, raw_rows: list[tuple], **options
) -> Warehouse:
    """Reopen the warehouse at the same path with `raw_rows` as its raw table."""
    return Warehouse(
        warehouse.spark,
        warehouse.folder.path,
        make_df(warehouse.spark, schemas.RAW, raw_rows),
        **options,
    )


def test_merges_across_month_boundary_match_reference_and_repair_fixes_drift(warehouse):
    history = make_edge_case_history(range(26, 38))
    expected = {}
    for cutoff in (make_timestamp(30, 0), make_timestamp(35, 0), make_timestamp(99)):
        raw_rows = [row for row in history if row[2] < cutoff]
        warehouse = reopen_with_raw(warehouse, raw_rows)
        model.run_models(warehouse)
        expected = brute_force.expected_fact_after_merge(expected, raw_rows)
        assert_same_rows(warehouse.facts(), expected.values())

    assert warehouse.month_ends.dates() == [date(2026, 9, 1)]
    staging_df = warehouse.staging.read()
    assert_same_rows(staging_df, brute_force.staged(history).values())
    assert_same_rows(
        warehouse.dim_videos.read(), marts.build_video_dimension(staging_df)
    )
    assert_same_rows(
        warehouse.dim_channels.read(), marts.build_channel_dimension(staging_df)
    )
    assert warehouse.rejects.read().count() == len(history) - len(
        brute_force.typed(history)
    )

    assert {
        drift_type
        for (drift_type,) in to_tuples(upkeep.repair_drift(warehouse), "drift")
    } == {"missing", "stale"}
    assert_same_rows(warehouse.facts(), brute_force.fact(history).values())
    assert upkeep.repair_drift(warehouse).isEmpty()


def test_merge_rewrites_only_lookback_window_and_repair_only_drifted_partitions(
    warehouse,
):
    initial_rows = make_on_time_rows(
        *(
            make_record("a", day_number, 100 * day_number)
            for day_number in (1, 2, 4, 5, 6)
        )
    )
    new_rows = [
        make_raw_row(make_record("a", 3, 390), 7),
        make_raw_row(make_record("a", 7, 700), 7),
    ]
    model.run_models(reopen_with_raw(warehouse, initial_rows), now=make_timestamp(6, 2))
    initial_fact_files = read_visible_files(warehouse.fact.path)
    initial_staging_files = read_visible_files(warehouse.staging.path)

    warehouse = reopen_with_raw(warehouse, initial_rows + new_rows)
    model.run_models(warehouse, now=make_timestamp(7, 2))
    merged_fact_files = read_visible_files(warehouse.fact.path)
    assert changed_partitions(
        initial_staging_files, read_visible_files(warehouse.staging.path)
    ) == {str(day(3)), str(day(7))}
    assert changed_partitions(initial_fact_files, merged_fact_files) == {
        str(day(day_number)) for day_number in (4, 5, 6, 7)
    }
    assert sorted(
        to_tuples(warehouse.fact.read(), "snapshot_date", "daily_views", "updated_at")
    ) == [
        (day(1), 0, make_timestamp(6, 2)),
        (day(2), 100, make_timestamp(6, 2)),
        (day(4), 10, make_timestamp(7, 2)),
        *((day(day_number), 100, make_timestamp(7, 2)) for day_number in (5, 6, 7)),
    ]
    assert model.refresh_fact_with_feed(warehouse).isEmpty()

    files_before_repair = read_visible_files(warehouse.fact.path)
    assert to_tuples(upkeep.repair_drift(warehouse), "snapshot_date", "drift") == [
        (day(3), "missing")
    ]
    assert changed_partitions(
        files_before_repair, read_visible_files(warehouse.fact.path)
    ) == {str(day(3))}


def test_wider_lookback_includes_late_arriving_snapshot(warehouse):
    initial_rows = make_on_time_rows(
        *(make_record("a", day_number, 100 * day_number) for day_number in (1, 6))
    )
    late_rows = [
        make_raw_row(make_record("a", day_number, 100 * day_number), 7)
        for day_number in (2, 3)
    ]
    for raw_rows in (initial_rows, initial_rows + late_rows):
        warehouse = reopen_with_raw(warehouse, raw_rows, lookback_days=3)
        stage.refresh_staging(warehouse)
        model.refresh_fact(warehouse)
    assert warehouse.fact.dates() == [day(1), day(3), day(6)]


def test_refresh_loads_all_rows_when_fact_has_no_dated_rows(warehouse):
    undated_rows = [make_raw_row(make_record("a", 1, 5, snapshot_date=None), 1)]
    for raw_rows in (
        undated_rows,
        undated_rows
        + make_on_time_rows(make_record("a", 2, 1), make_record("a", 9, 3)),
    ):
        stage.refresh_staging(reopen_with_raw(warehouse, raw_rows))
        model.refresh_fact(warehouse)
        assert_same_rows(warehouse.facts(), brute_force.fact(raw_rows).values())


def test_staging_is_rebuilt_when_partition_is_missing(warehouse, tmp_path):
    warehouse = reopen_with_raw(
        warehouse, make_on_time_rows(make_record("a", 1, 1), make_record("a", 2, 2))
    )
    stage.refresh_staging(warehouse)
    (local_path(warehouse.staging.path) / f"snapshot_date={day(1)}").rename(
        tmp_path / "lost"
    )
    stage.refresh_staging(warehouse)
    assert warehouse.staging.dates() == [day(1), day(2)]


def test_warehouse_persists_history_path_and_rejects_full_refresh_without_history(
    spark, warehouse, tmp_path
):
    history = make_on_time_rows(make_record("a", 1, 1), make_record("a", 2, 5))
    Warehouse(
        spark,
        f"{tmp_path}/by path",
        f"{export_tables(tmp_path, raw_videos=history)}/raw_videos.parquet",
    )
    reopened = Warehouse(spark, f"{tmp_path}/by path")
    assert_same_rows(reopened.raw(), history)
    start_staging(reopened, reopened.raw_stream()).awaitTermination()
    assert reopened.staging.read().count() == 2

    stage.refresh_staging(reopen_with_raw(warehouse, history))
    with pytest.raises(MissingHistoryError):
        model.run_models(Warehouse(spark, warehouse.folder.path), full_refresh=True)
    assert warehouse.staging.read().count() == 2


def test_upsert_matches_null_keys_and_rejects_duplicate_keys(spark, warehouse):
    schema = {"id": "string", "day": "date", "value": "int"}
    table = warehouse.table("values", schema, ["day"])
    table.replace(
        make_df(spark, schema, [(None, None, 1), ("", None, 2), ("a", day(1), 3)])
    )

    upsert(
        table,
        make_df(spark, schema, [(None, None, 4), ("a", day(2), 5)]),
        ["id", "day"],
    )
    with pytest.raises(DuplicateKeyError, match='"id":null'):
        upsert(
            table,
            make_df(spark, schema, [("a", day(1), 6), *[(None, day(2), 7)] * 2]),
            ["id", "day"],
        )

    assert_same_rows(
        table.read(),
        [(None, None, 4), ("", None, 2), ("a", day(1), 3), ("a", day(2), 5)],
    )


@pytest.mark.parametrize("seed", range(3))
def test_replay_daily_merges_matches_sequential_merges(spark, seed):
    undated_rows = [
        make_raw_row(make_record("a", 1, views, snapshot_date=None), views)
        for views in range(1, seed + 1)
    ]
    history = undated_rows + make_edge_case_history(seed=seed)
    stored, inserted_dates, updated_dates = {}, {}, {}
    for run_date in sorted({row[2].date() for row in history}):
        merged = brute_force.expected_fact_after_merge(
            stored, [row for row in history if row[2].date() <= run_date]
        )
        inserted_dates = dict.fromkeys(merged, run_date) | inserted_dates
        updated_dates |= {
            key: run_date for key, row in merged.items() if stored.get(key) != row
        }
        stored = merged

    replayed_df = replay_daily_merges(
        staging.parse_raw_rows(make_df(spark, schemas.RAW, history), topics=False)
    )
    assert_same_rows(
        replayed_df,
        [
            (*row, inserted_dates[key], updated_dates[key])
            for key, row in stored.items()
        ],
    )

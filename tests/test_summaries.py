"""Test the persisted sketches used to count active videos."""

from tests.frames import make_df, to_tuples
from tests.samples import day, make_on_time_rows, make_raw_row, make_record
from viewledger import schemas
from viewledger.catalogue import run_report
from viewledger.plans import stage
from viewledger.plans.summaries import store_activity_sketches

HISTORY = make_on_time_rows(
    *(make_record("a", n, 10 * n) for n in (1, 2, 3, 4)),
    make_record("b", 1, 5),
    make_record("b", 2, 6)
)


def get_weekly_active_videos(warehouse) -> dict:
    report_df = run_report(warehouse, "approx_active_videos").where("channel_id = 'c1'")
    return dict(to_tuples(report_df, "snapshot_date", "active_videos_7d"))


def test_report_skips_staging_files_when_sketches_are_up_to_date(
    spark, warehouse, tmp_path
):
    assert (
        store_activity_sketches(warehouse),
        get_weekly_active_videos(warehouse),
    ) == (None, {})
    warehouse.import_raw(make_df(spark, schemas.RAW, HISTORY))
    stage.refresh_staging(warehouse)
    assert [store_activity_sketches(warehouse) for _ in range(2)] == [day(1), None]
    for file in tmp_path.glob("warehouse/stg_videos/*/*.parquet"):
        file.write_text("Spoilt on purpose, so that reading it would fail")

    assert get_weekly_active_videos(warehouse) == {day(2): 2, day(3): 2, day(4): 2}


def test_restated_snapshot_invalidates_sketches_for_later_dates(spark, warehouse):
    warehouse.import_raw(make_df(spark, schemas.RAW, HISTORY))
    stage.refresh_staging(warehouse)
    store_activity_sketches(warehouse)
    stage.stage_batch(
        warehouse,
        make_df(spark, schemas.RAW, [make_raw_row(make_record("a", 3, 40), 5)]),
        "restated",
    )

    expected_without_last_gain = {day(2): 2, day(3): 2}
    assert get_weekly_active_videos(warehouse) == expected_without_last_gain
    assert store_activity_sketches(warehouse) == day(3)
    assert get_weekly_active_videos(warehouse) == expected_without_last_gain

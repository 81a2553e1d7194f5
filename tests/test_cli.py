"""End-to-end CLI tests, from extraction against a fake service through to reports."""

import json
import shlex

import pytest

from tests.fake_service import roster
from tests.frames import export_tables, to_tuples
from tests.samples import day, make_record
from viewledger import catalogue, cli
from viewledger.streaming import monitors
from viewledger.warehouse import Warehouse


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Return a directory populated by running the daily pipeline for two days."""
    folder = tmp_path_factory.mktemp("site")
    (folder / "roster.json").write_text(roster("c1", "c2"))
    path_args = f"--landing {folder}/landing --warehouse {folder}/tables --call-log {folder}/calls"
    source_args = (
        f"--roster {folder}/roster.json --fetch tests.fake_service:SMALL_SERVICE"
    )
    for number in (1, 2):
        assert (
            cli.main(
                f"daily --date {day(number)} {path_args} {source_args}".split(), spark
            )
            == 0
        )
    return folder


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str, status: int = 0) -> list[dict]:
        capsys.readouterr()
        assert cli.main(shlex.split(command), spark) == status
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_report_reflects_data_from_daily_runs(run, root):
    (channel,) = run(f"report channel_engagement --warehouse {root}/tables")
    assert (
        channel["active_videos"],
        channel["total_daily_views"],
        channel["avg_engagement_rate_pct"],
    ) == (3, 300, 6.0)


def test_main_reports_match_equivalent_sql_on_reopened_warehouse(run, root):
    latest_snapshot_filter = "WHERE snapshot_date = (SELECT max(snapshot_date) FROM fct_daily_video_performance)"
    statements = {
        "top_videos_by_velocity": f"""
            SELECT video_title, channel_title, daily_views, cumulative_views, engagement_rate_pct
            FROM fct_daily_video_performance JOIN dim_channels USING (channel_id) JOIN dim_videos USING (video_id)
            {latest_snapshot_filter} ORDER BY daily_views DESC, video_id LIMIT 5""",
        "channel_engagement": f"""
            SELECT channel_title, count(DISTINCT video_id) AS active_videos, sum(daily_views) AS total_daily_views,
                round(avg(engagement_rate_pct), 3) AS avg_engagement_rate_pct,
                sum(cumulative_views) AS total_channel_views
            FROM fct_daily_video_performance JOIN dim_channels USING (channel_id) {latest_snapshot_filter} GROUP BY ALL""",
    }
    for name, statement in statements.items():
        assert run(f"sql '{statement}' --warehouse {root}/tables") == run(
            f"report {name} --warehouse {root}/tables"
        )


def test_run_log_records_video_counts_and_quota_usage_per_channel(run, root):
    runs = run(f"runs --warehouse {root}/tables")
    assert [(row["records_extracted"], row["elapsed_ms"] > 0) for row in runs] == [
        (3, True)
    ] * 2
    channels = run(f"runs --channels --first {day(2)} --warehouse {root}/tables")
    counts = [
        (row["channel_id"], row["video_count"], row["quota_units"]) for row in channels
    ]
    assert sorted(counts) == [("c1", 2, 3), ("c2", 1, 3)]


def test_failures_exit_with_status_one(run, root):
    (failures,) = run(f"check --warehouse {root}/tables --date {day(1)}", status=1)
    assert {name: count for name, count in failures.items() if count} == {
        "snapshot_date_not_future": 3
    }
    failed_rows = run(
        f"failures --warehouse {root}/tables --check snapshot_date_not_future"
    )
    assert sorted((row["video_id"], row["snapshot_date"]) for row in failed_rows) == [
        (id_, str(day(2))) for id_ in "abc"
    ]
    run(f"check --warehouse {root}/tables --date {day(2)}")
    assert run(f"failures --warehouse {root}/tables") == []
    run(f"check --warehouse {root}/mistyped", status=1)
    run(f"freshness --warehouse {root}/mistyped", status=1)
    run(
        f"score video_topics --warehouse {root}/tables --rosters {root}/roster.json",
        status=1,
    )
    run(
        f"extract --landing {root}/landing --roster {root}/none.json --call-log {root}/calls",
        status=1,
    )


def test_maintenance_commands_run_on_stored_tables(run, root):
    assert run(f"freshness --warehouse {root}/tables")[0]["status"] == "pass"
    assert run(f"repair --warehouse {root}/tables") == []
    assert run(f"compact --warehouse {root}/tables") == [
        {"rows_before": 6, "rows_after": 6}
    ]
    assert run(f"sketch --warehouse {root}/tables") == [{"sketched_from": str(day(1))}]
    assert run(f"export --warehouse {root}/tables") == [{"rows_exported": 6}]


def test_audits_landing_zone_and_call_log(run, root):
    files = run(f"manifest --landing {root}/landing --first {day(2)}")
    assert {(file["execution_date"], file["is_sound"]) for file in files} == {
        (str(day(2)), True)
    }
    assert sum(file["records_count"] for file in files) == 3

    audits = {
        name: run(f"calls {name} --call-log {root}/calls")
        for name in catalogue.CALL_AUDITS
    }
    assert sum(row["quota_units"] for row in audits["api_quota_usage"]) == 12
    assert [row["status"] for row in audits["uploads_playlist_resolve"]] == ["ok"] * 4
    assert audits["catalogue_changes"] == audits["bad_detail_items"] == []


def test_merge_publishes_change_feed(spark, run, root, tmp_path):
    for number in (1, 2):
        run(
            f"load --date {day(number)} --landing {root}/landing --warehouse {tmp_path}"
        )
        run(f"model --change-feed --warehouse {tmp_path}")
    changes = to_tuples(
        spark.read.parquet(f"{tmp_path}/fact_changes"), "snapshot_date", "change_type"
    )
    assert sorted(changes) == [(day(1), "inserted")] * 3 + [(day(2), "inserted")] * 3


def test_streams_consume_raw_table_and_call_log(spark, run, root):
    run(f"stream channel_freshness --warehouse {root}/tables")
    run(f"stream api_error_rates --warehouse {root}/tables --calls {root}/calls")
    warehouse = Warehouse(spark, f"{root}/tables")
    assert to_tuples(
        monitors.channel_freshness(warehouse), "rows_received", "newest_snapshot_date"
    ) == [(6, day(2))]
    assert (
        sum(
            calls
            for (calls,) in to_tuples(monitors.api_error_rates(warehouse), "calls")
        )
        == 2 * 12
    )


def test_score_uses_previously_trained_model(run, root):
    assert run(f"train video_segments --warehouse {root}/tables") == [
        {"rows_scored": 3}
    ]
    assert [
        row["segment"] for row in run(f"score video_segments --warehouse {root}/tables")
    ] == [0, 0, 0]


def test_land_reports_payloads_and_rejected_records(run, tmp_path):
    records = [
        make_record("a", 1, 1),
        make_record("b", 1, 1),
        make_record("c", 1, 1, snapshot_date="soon"),
    ]
    tables = export_tables(tmp_path, video_records=records)
    (report,) = run(
        f"land --records {tables}/video_records.parquet --landing {tmp_path}/landing"
    )
    assert [payload["records"] for payload in report["payloads"]] == [2]
    assert report["records_with_invalid_date"] == 1

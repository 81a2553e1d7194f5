"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.frames import make_df
from tests.samples import day, make_on_time_rows, make_record
from viewledger import schemas
from viewledger.catalogue import QUERIES, run_report, train_model
from viewledger.operators.joins import join_lookup
from viewledger.operators.ranking import running_totals
from viewledger.plans import stage
from viewledger.warehouse import Warehouse


@pytest.fixture
def executed_plan(capsys):
    def execute_and_explain(df: DataFrame) -> str:
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return execute_and_explain


@contextmanager
def settings(spark, values: dict[str, str]):
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def strip_initial_plans(plan: str) -> str:
    """Remove the adaptive query execution "Initial Plan" sections from explain output."""
    return re.sub(r"(?m)^([ :]*)\+- == Initial Plan ==\n(\1   .*\n)*", "", plan)


def test_partial_deduplication_runs_before_first_of_two_shuffles(
    spark, data_root, executed_plan
):
    plan = strip_initial_plans(
        executed_plan(QUERIES["daily_video_metrics"](spark, str(data_root / "sf0.001")))
    )
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_max" in plan.rpartition("Exchange")[2]
    assert plan.count("from_json") == 1
    assert not re.search("Python|Arrow|topic_categories", plan)


@pytest.mark.parametrize("name", ["check_unique", "fact_video_join"])
def test_plan_using_staging_twice_scans_once_and_reuses_exchange(
    spark, data_root, executed_plan, name
):
    plan = strip_initial_plans(
        executed_plan(QUERIES[name](spark, str(data_root / "sf0.01")))
    )
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 1)


@pytest.mark.parametrize("name", ["check_relationships", "merge_upsert"])
def test_plan_using_previous_and_current_state_scans_once(
    spark, data_root, executed_plan, name
):
    assert (
        strip_initial_plans(
            executed_plan(QUERIES[name](spark, str(data_root / "sf0.01")))
        ).count("FileScan")
        == 1
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(
    spark, executed_plan, how
):
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    skewed_df = spark.range(30_000, numPartitions=8).select(
        join_key.alias("key"), F.sha1(F.hex("id")).alias("text")
    )
    lookup_df = skewed_df.where(F.col("key") % 2 == 0).groupBy("key").count()
    cluster_like_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, cluster_like_conf):
        assert "skew=true" in executed_plan(
            join_lookup(skewed_df, lookup_df, ["key"], how)
        )


def test_running_totals_distribute_skewed_group_across_partitions(spark):
    df = spark.range(200_000).select(
        F.lit("hot").alias("group"), F.col("id").alias("value"), F.lit(1).alias("rows")
    )
    eight_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    }
    with settings(spark, eight_partition_conf):
        totals_df = running_totals(df, ["group"], ["value"], ["rows"])
        partition_counts_df = totals_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.col("rows_before") == F.col("value"))
        )
        correct_row_counts = [count for _, count in partition_counts_df.collect()]
    assert sum(correct_row_counts) == 200_000
    assert max(correct_row_counts) < 50_000


def test_merge_skips_staging_files_of_compacted_months(spark, tmp_path):
    raw_df = make_df(
        spark,
        schemas.RAW,
        make_on_time_rows(
            *(make_record("a", day_number, day_number) for day_number in (1, 2, 30, 35))
        ),
    )
    warehouse = Warehouse(spark, str(tmp_path), raw_df)
    stage.refresh_staging(warehouse)
    stage.compact_history(warehouse, day(35))
    for file in tmp_path.glob("stg_videos/snapshot_date=2026-09-*/*.parquet"):
        file.write_text("Spoilt on purpose, so that reading it would fail")

    assert sorted(
        row.view_count for row in stage.history_from(warehouse, day(35)).collect()
    ) == [30, 35]


def test_reports_on_latest_dates_skip_staging_files_of_compacted_months(
    spark, tmp_path
):
    records = [
        make_record(video_id, day_number, day_number)
        for video_id in "abc"
        for day_number in (1, 30, 50)
    ] + [make_record(None, 70, 1)]
    warehouse = Warehouse(
        spark, str(tmp_path), make_df(spark, schemas.RAW, make_on_time_rows(*records))
    )
    stage.refresh_staging(warehouse)
    stage.compact_history(warehouse, day(50))
    for file in tmp_path.glob("stg_videos/snapshot_date=2026-09-*/*.parquet"):
        file.write_text("Spoilt on purpose, so that reading it would fail")

    assert run_report(warehouse, "channel_scorecard").first().total_daily_views == 60
    assert (
        run_report(warehouse, "title_term_performance").first().total_daily_views == 60
    )
    assert [
        row.recent_views for row in run_report(warehouse, "trending_videos").collect()
    ] == [20] * 3
    assert train_model(warehouse, "video_segments").count() == 3

"""Tests for the optimizations that limit the shuffle, file and task sizes of the jobs."""

from collections import defaultdict
from functools import partial
from hashlib import md5
from itertools import groupby

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tests import brute_force
from tests.frames import assert_same_rows, make_df, local_path, to_tuples
from tests.samples import day, make_on_time_rows, make_raw_row, make_record
from viewledger import schemas, storage
from viewledger.models import merge_replay, staging
from viewledger.models.metrics import daily_metrics
from viewledger.operators.merge import upsert
from viewledger.operators.snapshots import aggregate_by_key
from viewledger.plans import model, retention, stage
from viewledger.quality import checks
from viewledger.quality.loads import restatements
from viewledger.quality.profile import build_profile_sql
from viewledger.storage import materialize, get_checkpoint_root
from viewledger.streaming import milestones, models, runner
from viewledger.warehouse import Warehouse

HISTORY = make_on_time_rows(
    *(
        make_record(f"v{n}", day_number, n * day_number)
        for day_number in range(1, 15)
        for n in range(10)
    )
)


def count_shuffles(df: DataFrame, capsys) -> int:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.count("Exchange ")


@pytest.fixture
def write_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of the latest write to each table, keyed by table name."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plans[path.rpartition("/")[2]] = (
            writer._df._jdf.queryExecution().executedPlan().toString()
        )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_aggregate_by_key_partitions_by_video_month_and_groups_by_day(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    keys = [
        (video_id, snapshot_date)
        for video_id in ("a", "b", None)
        for snapshot_date in (None, *map(day, range(-40, 40)))
    ]
    df = make_df(session, {"video_id": "string", "snapshot_date": "date"}, keys * 2)
    counts_df = aggregate_by_key(df, schemas.SNAPSHOT_KEY, F.count("*").alias("copies"))
    actual = to_tuples(
        counts_df.withColumn("task", F.spark_partition_id()),
        *schemas.SNAPSHOT_KEY,
        "copies",
        "task",
    )
    assert_same_rows([row[:3] for row in actual], [(*key, 2) for key in keys])
    partitions_by_video_month = defaultdict(set)
    for video_id, snapshot_date, _, partition_id in actual:
        partitions_by_video_month[video_id, snapshot_date and snapshot_date.month].add(
            partition_id
        )
    assert {
        len(partition_ids) for partition_ids in partitions_by_video_month.values()
    } == {1}


def test_revisions_are_not_partitioned_by_date_and_are_applied_on_lookup(
    spark, warehouse, tmp_path
):
    stage.stage_batch(
        warehouse,
        make_df(
            spark, schemas.RAW, [make_raw_row(make_record("v1", 2, 7, title="New"), 20)]
        ),
        "first",
    )
    stage.stage_batch(warehouse, make_df(spark, schemas.RAW, HISTORY), "second")
    assert not list(tmp_path.glob("warehouse/stg_videos.revisions/*/snapshot_date=*"))
    assert warehouse.staging.dates() == [day(day_number) for day_number in range(1, 15)]
    keys_df = make_df(
        spark,
        {"video_id": "string", "snapshot_date": "date"},
        [("v1", day(2)), ("v2", day(2))],
    )
    assert_same_rows(
        warehouse.staging.lookup(keys_df).select("video_title"),
        [("New",), ("Video v2",)],
    )


def test_import_raw_sorts_payloads_and_writes_one_file_per_small_load(spark, warehouse):
    warehouse.import_raw(make_df(spark, schemas.RAW, HISTORY[::-1]).coalesce(1))
    files = warehouse.loads.read().inputFiles()
    payloads = to_tuples(spark.read.parquet(files[0]), "raw_payload")
    assert (len(files), len(payloads), payloads) == (14, 10, sorted(payloads))


def test_merge_replay_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(merge_replay, "VERSIONS_PER_TASK", 15)
    replayed_df = merge_replay.replay_daily_merges(
        staging.parse_raw_rows(make_df(spark, schemas.RAW, HISTORY), topics=False)
    )
    assert replayed_df.rdd.getNumPartitions() == 10


def test_arrival_flags_and_daily_metrics_share_one_shuffle(spark, capsys):
    keys = [
        (video_id, snapshot_date)
        for video_id in ("a", None)
        for snapshot_date in (day(1), day(2), None)
    ]
    snapshots = [dict(zip(schemas.SNAPSHOT_KEY, key)) for key in keys]
    flagged_df = models._flag_arrived_snapshots(
        *(
            make_df(spark, schemas.SNAPSHOT, rows)
            for rows in (snapshots, snapshots[1::2])
        )
    )
    assert count_shuffles(daily_metrics(flagged_df), capsys) == 1
    assert_same_rows(
        flagged_df.select(*schemas.SNAPSHOT_KEY, "arrived"),
        [(*key, key in keys[1::2]) for key in keys],
    )


def test_parsed_batch_is_clustered_by_video(spark, warehouse):
    batch = stage.stage_batch(warehouse, make_df(spark, schemas.RAW, HISTORY), "first")
    assert [
        len(list(group)) for _, group in groupby(to_tuples(batch.typed, "video_id"))
    ] == [14] * 10


def test_tables_and_intermediate_results_use_zstd_compression(spark, warehouse):
    df = make_df(spark, schemas.RAW, HISTORY)
    files = warehouse.store("copy", df).inputFiles() + materialize(df).inputFiles()
    assert {file.split(".")[-2] for file in files} == {"zstd"}


def test_warehouse_caps_partition_sizes_and_preserves_smaller_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    Warehouse(session)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "1m"
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == str(
        32 << 20
    )


def test_replay_writes_deliveries_incrementally(spark):
    written_rows = []

    def start_query(stream_df: DataFrame):
        files = local_path(get_checkpoint_root(spark)).glob("replay-*/**/*.parquet")
        written_rows.append(
            to_tuples(spark.read.parquet(*map(str, files)), *schemas.RAW)
        )
        return stream_df.writeStream.format("noop").trigger(availableNow=True).start()

    runner.replay([make_df(spark, schemas.RAW, HISTORY)], start_query, deliveries=2)
    assert 0 < len(written_rows[0]) < len(HISTORY)
    assert_same_rows(written_rows[1], HISTORY)


def test_archive_raw_clusters_payloads_by_video(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        retention,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    retention.archive_raw(
        Warehouse(spark, history=make_df(spark, schemas.RAW, HISTORY).coalesce(1)),
        day(10),
    )
    assert [
        len(list(group))
        for _, group in groupby(to_tuples(materialized_dfs[0], "video_id"))
    ] == [14] * 10


def test_restatements_count_versions_and_loads_in_two_shuffles(spark, capsys):
    raw_rows = [
        make_raw_row(make_record("a", 1, views), load_day)
        for views, load_day in ((5, 1), (5, 1), (6, 1), (6, 2), (5, 3))
    ]
    restatements_df = restatements(
        staging.parse_raw_rows(make_df(spark, schemas.RAW, raw_rows), topics=False)
    )
    assert count_shuffles(restatements_df, capsys) == 2
    assert to_tuples(
        restatements_df, "raw_rows", "versions", "loads", "kept_views"
    ) == [(5, 2, 3, 5)]


def test_full_refresh_builds_marts_without_rereading_staging_by_date(
    spark, monkeypatch
):
    warehouse = Warehouse(spark, history=make_df(spark, schemas.RAW, HISTORY))
    scratch_dirs_before = set(local_path(get_checkpoint_root(spark)).glob("scratch-*"))
    monkeypatch.delattr(model, "history_from")
    model.run_models(warehouse, full_refresh=True)
    assert_same_rows(warehouse.facts(), brute_force.fact(HISTORY).values())
    assert (
        warehouse.dim_videos.read().count(),
        warehouse.dim_channels.read().count(),
    ) == (10, 1)
    assert (
        set(local_path(get_checkpoint_root(spark)).glob("scratch-*"))
        == scratch_dirs_before
    )


def test_full_refresh_compacts_past_months_for_next_merge(spark):
    raw_rows = HISTORY + make_on_time_rows(make_record("v1", 40, 500))
    warehouse = Warehouse(spark, history=make_df(spark, schemas.RAW, raw_rows))
    model.run_models(warehouse, full_refresh=True)
    assert to_tuples(warehouse.month_ends.read(), "snapshot_date") == [(day(14),)] * 10

    raw_rows += [
        make_raw_row(make_record("v2", 20, 600), 41),
        make_raw_row(make_record("v2", 41, 700), 41),
    ]
    model.run_models(
        Warehouse(spark, warehouse.folder.path, make_df(spark, schemas.RAW, raw_rows))
    )
    assert to_tuples(
        warehouse.facts().where(F.col("snapshot_date") == day(41)), "daily_views"
    ) == [(100,)]


def build_merged_warehouse(spark, raw_rows: list[tuple], **options) -> Warehouse:
    """Build a warehouse from the first nine days of `HISTORY`, then merge `raw_rows` into it."""
    initial_warehouse = Warehouse(
        spark, history=make_df(spark, schemas.RAW, HISTORY[:90])
    )
    model.run_models(initial_warehouse)
    warehouse = Warehouse(
        spark, initial_warehouse.folder.path, make_df(spark, schemas.RAW, raw_rows)
    )
    model.run_models(warehouse, **options)
    return warehouse


def test_merge_shuffles_staging_once_and_writes_change_feed_without_rebalance(
    spark, write_plans, monkeypatch
):
    monkeypatch.setattr(storage, "ROWS_PER_SLICE", 25, raising=False)
    raw_rows = [*HISTORY, make_raw_row(make_record("v1", 8, 999), 12)]
    warehouse = build_merged_warehouse(spark, raw_rows, change_feed=True)
    assert write_plans["stg_videos"].count("Exchange ") == 1
    assert "REBALANCE" not in write_plans["fact_changes"]
    assert_same_rows(warehouse.staging.read(), brute_force.staged(raw_rows).values())


def test_upsert_uses_one_shuffle_sized_by_row_count(
    spark, warehouse, write_plans, monkeypatch
):
    monkeypatch.setattr(storage, "ROWS_PER_SLICE", 25)
    schema = {"id": "int", "day": "date", "value": "int"}
    table = warehouse.table("values", schema, ["day"])
    table.replace(make_df(spark, schema, [(n, day(1), 0) for n in range(100)]))
    upsert(
        table,
        make_df(spark, schema, [(n, day(1), 1) for n in range(50, 150)]),
        ["id", "day"],
    )
    (exchange,) = (
        line for line in write_plans["values"].splitlines() if "Exchange " in line
    )
    assert ", 8)" in exchange
    assert_same_rows(table.read(), [(n, day(1), int(n >= 50)) for n in range(150)])


def test_find_failing_rows_avoids_fact_shuffle_when_few_keys_fail(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    ids = [md5(bytes(n)).hexdigest() for n in range(2_000)]
    rows = [
        dict(performance_pk=key, video_id=key, channel_id="c1", snapshot_date=day(1))
        for key in ids
    ]
    fact_df = materialize(
        make_df(session, schemas.FACT, [*rows, rows[1] | {"channel_id": "c2"}])
    )
    videos_df = materialize(make_df(session, {"video_id": "string"}, zip(ids[1:])))
    failing_df = checks.find_failing_rows(
        fact_df,
        videos_df,
        make_df(session, {"channel_id": "string"}, [("c1",)]),
        day(1),
    )
    failing_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    expected = [
        ("relationships_video_id", ids[0]),
        ("relationships_channel_id", ids[1]),
    ]
    assert_same_rows(
        failing_df.select("check_name", "video_id"),
        expected + [("unique_performance_pk", ids[1])] * 2,
    )


def test_full_refresh_computes_fact_surrogate_key_after_last_shuffle(
    spark, write_plans
):
    model.run_models(
        Warehouse(spark, history=make_df(spark, schemas.RAW, HISTORY)),
        full_refresh=True,
    )
    post_shuffle, _, pre_shuffle = write_plans["fct_daily_video_performance"].partition(
        "Exchange "
    )
    assert "md5(" in post_shuffle
    assert "md5(" not in pre_shuffle and "video_title" not in pre_shuffle


def test_profile_does_not_expand_rows_per_column(spark, warehouse, capsys):
    warehouse.fact.replace(
        model.stamped(
            make_df(
                spark, schemas.FACT, [{"video_id": key} for key in ("a", "a", None)]
            )
        )
    )
    profile_df = model.run_sql(warehouse, build_profile_sql())
    profile_df.explain()
    assert "Expand" not in capsys.readouterr().out
    counts = {row[:2]: row[2:] for row in to_tuples(profile_df)}
    assert counts["fct_daily_video_performance", "video_id"] == (3, 1, 1)
    assert (len(counts), counts["dim_videos", "video_id"]) == (22, (0, 0, 0))


def test_quality_gate_encodes_hex_digests_as_binary_without_collisions(spark):
    text = "jklmnopqrstuvwxy"
    digest = text.encode().hex()
    keys = [
        digest,
        digest.upper(),
        f"{digest}\n",
        text,
        "",
        None,
        None,
        "0" * 32,
        "0" * 32,
    ]
    fact_df = make_df(spark, schemas.FACT, [{"performance_pk": key} for key in keys])
    assert len(fact_df.select(checks._encode_key(F.lit(digest))).first()[0]) == 17
    failures = dict(
        to_tuples(
            checks.quality_gate(fact_df, fact_df, fact_df, day(1)),
            "check_name",
            "failures",
        )
    )
    assert failures["unique_performance_pk"] == 1


def test_milestones_split_large_delivery_into_micro_batches_without_data_loss(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(milestones, "_RAW_BYTES_PER_TASK", 1)
    raw_df = make_df(
        spark,
        schemas.RAW,
        make_on_time_rows(*(make_record("a", n, 10**n) for n in range(1, 5))),
    )
    start_query = partial(milestones.start_milestones, warehouse)
    runner.replay(
        [raw_df.coalesce(2)],
        start_query,
        deliveries=1,
        batch_bytes=milestones.get_max_batch_bytes(spark),
    )
    assert len(milestones.milestone_table(warehouse).revisions()) == 2
    assert sorted(to_tuples(milestones.milestones(warehouse), "milestone")) == [
        (1_000,),
        (10_000,),
    ]

"""Test channel erasure and archiving of old raw rows."""

import json

import pytest

from tests import brute_force
from tests.frames import (
    assert_same_rows,
    changed_partitions,
    export_tables,
    read_visible_files,
    make_df,
    to_tuples,
)
from tests.samples import make_edge_case_history, day, make_raw_row, make_record
from viewledger import cli, schemas
from viewledger.plans.retention import archive_raw, erase_channels
from viewledger.warehouse import Warehouse


def test_erasure_propagates_to_all_layers_and_restores_superseded_rows(
    spark, warehouse, tmp_path, capsys
):
    retained_rows = [
        make_raw_row(make_record("moved", 1, 10), 1),
        make_raw_row(make_record("moved", 3, 50), 3),
        make_raw_row('"gone"', 3),
    ]
    rows_to_erase = [
        make_raw_row(make_record("moved", 1, 11, channel_id="gone"), 2),
        make_raw_row(make_record("moved", 2, 40, channel_id="gone"), 2),
        make_raw_row(make_record("unreadable", 3, "n/a", channel_id="gone"), 3),
    ]
    warehouse_args = ["--warehouse", warehouse.folder.path]
    tables_dir = export_tables(tmp_path, raw_videos=retained_rows + rows_to_erase)
    cli.main(
        ["import", "--raw", f"{tables_dir}/raw_videos.parquet", *warehouse_args], spark
    )
    cli.main(["model", *warehouse_args], spark)
    cli.main(["sketch", *warehouse_args], spark)
    files_before = read_visible_files(warehouse.loads.path)

    for expected_deleted in (3, 0):
        capsys.readouterr()
        cli.main(["erase", "gone", "Gone", *warehouse_args], spark)
        report = dict(
            json.loads(line).values() for line in capsys.readouterr().out.splitlines()
        )
        assert report == {"gone": expected_deleted, "Gone": 0}
        assert_same_rows(warehouse.raw(), retained_rows)
        assert_same_rows(warehouse.facts(), brute_force.fact(retained_rows).values())
    assert changed_partitions(
        files_before, read_visible_files(warehouse.loads.path)
    ) == {str(day(2)), str(day(3))}
    assert to_tuples(warehouse.rejects.read(), "raw_payload") == [('"gone"',)]
    assert warehouse.activity_sketches.read().isEmpty()
    assert to_tuples(warehouse.dim_channels.read(), "channel_id") == [("c1",)]


def test_erasure_rejects_external_history(spark):
    warehouse = Warehouse(spark, history=make_df(spark, schemas.RAW, []))
    with pytest.raises(ValueError, match="never changed"):
        erase_channels(warehouse, make_df(spark, {"channel_id": "string"}, [("c1",)]))


def test_archiving_preserves_gains_since_cutoff_and_is_idempotent(spark):
    def get_facts_since_cutoff(raw_rows: list[tuple]) -> dict:
        return {
            key: row
            for key, row in brute_force.fact(raw_rows).items()
            if key[1] is None or key[1] >= day(30)
        }

    history = make_edge_case_history()
    tiers = archive_raw(
        Warehouse(spark, history=make_df(spark, schemas.RAW, history)), day(30)
    )
    retained_rows = to_tuples(tiers.kept.read())
    archived_rows = to_tuples(tiers.archived.read())
    assert_same_rows(retained_rows + archived_rows, history)
    assert archived_rows and get_facts_since_cutoff(
        retained_rows
    ) == get_facts_since_cutoff(history)
    rerun_report = archive_raw(
        Warehouse(spark, history=tiers.kept.path), day(30)
    ).report()
    assert (rerun_report["kept"]["rows"], rerun_report["archived"]["rows"]) == (
        len(retained_rows),
        0,
    )

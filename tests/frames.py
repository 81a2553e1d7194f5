"""Helpers for building test tables and comparing results."""

from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from viewledger import schemas
from viewledger.schemas import Columns

EXPORTED_TABLES = {
    "raw_videos": schemas.RAW,
    "landed_files": schemas.LANDED_FILES,
    "video_records": schemas.RECORD,
    "roster_files": schemas.ROSTER_FILES,
    "channel_responses": schemas.CHANNEL_CALLS,
    "playlist_responses": schemas.PLAYLIST_CALLS,
    "video_responses": schemas.VIDEO_CALLS,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(columns: Columns, rows: Iterable[tuple | dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(
        [row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows],
        schema,
    )


def make_df(
    spark: SparkSession, columns: Columns, rows: Iterable[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(columns, rows), schemas.to_ddl(columns)
    )


def export_tables(output_dir: Path, base: Path | None = None, **rows: list) -> str:
    """Write all seven tables as Parquet, appending `rows` to the rows read from the `base` directory, if given."""
    output_dir.mkdir(exist_ok=True)
    for name, columns in EXPORTED_TABLES.items():
        base_rows = pq.read_table(base / f"{name}.parquet").to_pylist() if base else []
        pq.write_table(
            make_arrow_table(columns, base_rows + rows.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def to_tuples(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    if columns:
        table = table.select(list(columns))
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match, ignoring order but counting duplicates. Doubles use a tolerance of 1e-9."""

    def sort_rows(rows) -> list[tuple]:
        def sort_key(row: tuple) -> tuple:
            return [repr(v) for v in row if not isinstance(v, float)], [
                v for v in row if isinstance(v, float)
            ]

        return sorted(
            to_tuples(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=sort_key,
        )

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-9)
            if isinstance(value, float)
            else value
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(map(approx_if_float, expected_row))
    assert len(actual) == len(expected)


def local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def read_visible_files(path: str) -> dict[str, bytes]:
    """Read all non-hidden files under `path`, so tests can detect whether a job modified them."""
    root = local_path(path)
    visible_files = (
        file for file in root.rglob("*") if file.is_file() and file.name[0] not in "._"
    )
    return {str(file.relative_to(root)): file.read_bytes() for file in visible_files}


def changed_partitions(before: dict[str, bytes], after: dict[str, bytes]) -> set[str]:
    return {
        path.split("/")[0].partition("=")[2]
        for path, _ in set(before.items()) ^ set(after.items())
    }

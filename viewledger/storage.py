"""Parquet tables and intermediate results on storage shared by all executors."""

import re
import tempfile
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from viewledger.functions.parsing import DATE_PATTERN, with_columns_evaluated_once
from viewledger.schemas import Columns, to_ddl
from viewledger.session import is_local

# By default, the streaming file source skips files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"
BATCH_BYTES = 32 << 30
ROWS_PER_SLICE = 200_000
SLICE_COLUMN = "_slice"

_CODEC = "zstd"
_CONCURRENT_RENAMES = 16
_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


class Folder:
    """Hadoop FileSystem operations relative to a base directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(path)
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(root).toString()

    def _at(self, relative_path: str):
        return self._hadoop_path(f"{self.path}/{relative_path}")

    def exists(self, relative_path: str = "") -> bool:
        return self._files.exists(self._at(relative_path))

    def paths(self, pattern: str) -> list[str]:
        """Return the paths that match a glob, relative to this directory."""
        statuses = self._files.globStatus(self._at(pattern)) or ()
        return [
            status.getPath().toString().removeprefix(f"{self.path}/")
            for status in statuses
        ]

    def matching(self, pattern: str) -> list[str]:
        """Return the base name of each path that matches a glob."""
        return [path.rpartition("/")[2] for path in self.paths(pattern)]

    def dates(self, prefix: str) -> list[date]:
        """Return the valid dates of entries named `<prefix>=<date>`, in ascending order."""
        date_strings = (name.partition("=")[2] for name in self.matching(f"{prefix}=*"))
        return sorted(filter(None, map(_parse_date, date_strings)))

    def make(self, relative_path: str = "") -> None:
        self._files.mkdirs(self._at(relative_path))

    def move(self, source: str, target: str) -> None:
        """Move a file or directory without overwriting. The target's parent directory must exist."""
        source_path = self._at(source)
        target_path = self._at(target)
        if self._files.exists(target_path):
            raise FileExistsError(f"{self.path}/{target} already exists")
        if not self._files.rename(source_path, target_path):
            raise OSError(f"Could not move {source} to {target} in {self.path}")

    def move_all(self, source_to_target: Mapping[str, str]) -> None:
        """Move each source to its target concurrently, since each rename is a round trip to storage."""
        with ThreadPoolExecutor(_CONCURRENT_RENAMES) as pool:
            list(pool.map(self.move, source_to_target, source_to_target.values()))

    def read_text(self, relative_path: str) -> str:
        """Read a small marker file, returning an empty string if it does not exist."""
        if not self.exists(relative_path):
            return ""
        stream = self._files.open(self._at(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, relative_path: str, text: str) -> None:
        self.write_bytes(relative_path, text.encode())

    def write_bytes(self, relative_path: str, content: bytes) -> None:
        stream = self._files.create(self._at(relative_path), True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    @contextmanager
    def temporary(self, label: str) -> Iterator[str]:
        """Create a uniquely named subdirectory, yield its name and delete it afterwards."""
        name = _make_unique_name(label)
        self.make(name)
        try:
            yield name
        finally:
            self._files.delete(self._at(name), True)

    def until_exit(self, label: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = _make_unique_name(label)
        self.make(name)
        self._files.deleteOnExit(self._at(name))
        return name


@dataclass(frozen=True)
class Table:
    """A Parquet table with a fixed schema. Concurrent writers are not supported.

    Rows are shuffled by partition before writing, except in log tables, where each write adds its own partitions.
    Date partitions are shuffled by week, since much of the text repeats daily and compresses better when adjacent.
    Sorting by `cluster_by` colocates repeated values when the input is not already in that order.
    """

    spark: SparkSession
    path: str
    columns: Columns
    partition_by: Sequence[str] = ()
    is_log: bool = False
    cluster_by: Sequence[str] = ()

    def exists(self, partition: str = "") -> bool:
        return Folder(self.spark, self.path).exists(partition)

    def partitions(self) -> list[str]:
        """Return the names of the top-level partition directories."""
        return Folder(self.spark, self.path).matching(f"{self.partition_by[0]}=*")

    def dates(self) -> list[date]:
        """Return the dates of a date-partitioned table in ascending order, without opening any files."""
        return Folder(self.spark, self.path).dates(self.partition_by[0])

    def read(self) -> DataFrame:
        """Read the table's current files, returning an empty DataFrame if it does not exist."""
        if not self.exists():
            return create_empty_dataframe(self.spark, self.columns)
        return (
            self.spark.read.schema(to_ddl(self.columns))
            .parquet(self.path)
            .select(*self.columns)
        )

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partition directories without listing the rest of the table."""
        if not partitions:
            return create_empty_dataframe(self.spark, self.columns)
        reader = self.spark.read.schema(to_ddl(self.columns)).option(
            "basePath", self.path
        )
        return reader.parquet(
            *(f"{self.path}/{partition}" for partition in sorted(partitions))
        ).select(*self.columns)

    def partition(self, partition_dir: str) -> "Table":
        """Return a leaf partition directory as a table without the partition columns."""
        data_columns = {
            name: dtype
            for name, dtype in self.columns.items()
            if name not in self.partition_by
        }
        return Table(self.spark, f"{self.path}/{partition_dir}", data_columns)

    def stream(self, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Stream an append-only table regardless of file age. A backlog is split into micro-batches."""
        if not (folder := Folder(self.spark, self.path)).paths(""):
            folder.make()
        # The file source returns partition columns last, which a stream started on an empty directory cannot infer.
        ordered_columns = dict(
            sorted(
                self.columns.items(), key=lambda column: column[0] in self.partition_by
            )
        )
        reader = self.spark.readStream.schema(to_ddl(ordered_columns))
        reader = reader.options(
            maxFileAge=UNLIMITED_FILE_AGE, maxBytesPerTrigger=batch_bytes
        )
        return (
            reader.option("recursiveFileLookup", not self.partition_by)
            .parquet(self.path)
            .select(*self.columns)
        )

    def replace(self, rows: DataFrame, dealt: bool = False) -> None:
        """Overwrite the whole table. `rows` must not be derived from this table."""
        self._writer(rows, dealt).option("partitionOverwriteMode", "static").parquet(
            self.path
        )

    def replace_partitions(self, rows: DataFrame, dealt: bool = False) -> None:
        """Overwrite only the partitions present in `rows`, committing once all tasks have succeeded.

        Set `dealt` to skip the shuffle when the rows are already repartitioned for writing.
        """
        self._writer(rows, dealt).option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

    def slice(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition by key into tasks of bounded size that each write few table partitions. Triggers a count.

        Neither grouping by `keys` and the added `SLICE_COLUMN` nor writing the result needs another shuffle.
        The keys must determine the table's partition column.
        """
        (partition_col,) = self.partition_by
        group = (
            F.trunc(partition_col, "week")
            if self.columns[partition_col] == "date"
            else F.col(partition_col)
        )
        slices_per_group = F.ceil(F.col("count") / ROWS_PER_SLICE)
        max_slices, num_tasks = (
            rows.groupBy(group)
            .count()
            .agg(F.max(slices_per_group), F.sum(slices_per_group))
            .first()
        )
        salt = F.pmod(
            F.xxhash64(group, *(key for key in keys if key != partition_col)),
            max_slices or 1,
        )
        return rows.withColumn(SLICE_COLUMN, F.xxhash64(group, salt)).repartition(
            num_tasks or 1, SLICE_COLUMN
        )

    def clear(self) -> None:
        """Truncate the table if it exists."""
        if self.exists():
            self.replace(create_empty_dataframe(self.spark, self.columns))

    def _writer(self, rows: DataFrame, dealt: bool) -> DataFrameWriter:
        rows = rows.select(*self.columns)
        if self.partition_by and not self.is_log and not dealt:
            rows = self.deal(
                rows.sortWithinPartitions(*self.cluster_by) if self.cluster_by else rows
            )
        return (
            rows.write.mode("overwrite")
            .option("compression", _CODEC)
            .partitionBy(*self.partition_by)
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows so that small partitions get one file each and large ones are split across tasks."""
        for depth, name in enumerate(self.partition_by):
            if self.columns[name] == "date":
                # Catalyst eliminates a sort directly before a shuffle, but not one before `with_columns_evaluated_once`.
                with_week_df = with_columns_evaluated_once(
                    rows, _week=F.trunc(name, "week")
                )
                return with_week_df.hint(
                    "rebalance", *self.partition_by[:depth], "_week"
                ).drop("_week")
        return rows.hint("rebalance", *self.partition_by)


def create_empty_dataframe(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create a DataFrame that Catalyst recognizes as empty and that does not start a Python worker."""
    return (
        spark.range(0)
        .select(F.inline(F.lit(None).cast(f"array<struct<{to_ddl(columns)}>>")))
        .limit(0)
    )


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the folder for intermediate data that the session names in `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="viewledger-"))
    return sc.getCheckpointDir()


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create a default output directory under the checkpoint root. It is deleted when the application exits."""
    root = Folder(spark, get_checkpoint_root(spark))
    return f"{root.path}/{root.until_exit(label)}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up the files that `materialize` writes inside the block, so long-running jobs do not accumulate them."""
    root = Folder(spark, get_checkpoint_root(spark))
    with root.temporary("scratch") as name:
        token = _scratch_scope.set(f"{root.path}/{name}")
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def materialize(
    rows: DataFrame,
    spark: SparkSession | None = None,
    codec: str | None = _CODEC,
    level: int | None = None,
) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, using the `spark` session if given.

    Unlike a cache, the copy survives executor loss. It also gives downstream joins accurate size statistics and
    allows column pruning. It is deleted when the enclosing `scratch_scope`, or otherwise the application, exits.
    If `codec` is None, the session's codec is used. A lower `level` makes Zstandard faster.
    """
    spark = spark or rows.sparkSession
    path = f"{_scratch_scope.get() or create_temp_folder(spark, 'scratch')}/{_make_unique_name('rows')}"
    options = {} if level is None else {"parquet.compression.codec.zstd.level": level}
    rows.write.options(**options).parquet(path, compression=codec)
    return spark.read.schema(rows.schema).parquet(path)


def _parse_date(text: str) -> date | None:
    try:
        return date.fromisoformat(text) if re.fullmatch(DATE_PATTERN, text) else None
    except ValueError:
        return None


def _make_unique_name(label: str) -> str:
    return f"{label}-{uuid.uuid4().hex}"

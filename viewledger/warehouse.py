"""Warehouse tables stored under a single root directory."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger import schemas
from viewledger.functions.times import (
    ONE_MICROSECOND,
    epoch_micros,
    from_micros,
    time_literal,
    to_micros,
)
from viewledger.models.metrics import daily_metrics
from viewledger.models.staging import LOAD_ORDER
from viewledger.operators.merge import LOOKBACK_DAYS
from viewledger.operators.revisions import KeyedTable
from viewledger.schemas import Columns
from viewledger.session import cap_partition_sizes, configure
from viewledger.storage import BATCH_BYTES, Folder, Table, create_temp_folder

_RAW_TABLE_NAME = "raw_videos"
# The load ID is the load's `ingested_at` in epoch microseconds.
_LOAD_ID_COLUMN = {"load_id": "bigint"}
_RAW_HISTORY_NAME = "raw_videos.history"


class MissingHistoryError(FileNotFoundError):
    """Raised when the external raw history cannot be found. Models built without it would be missing rows."""


@dataclass(frozen=True)
class Extent:
    """The raw table's contents at a point in time.

    `loads` holds the load partition paths, and `through` is the inclusive high-water mark of the external history.
    Loads are tracked individually because a restarted loader can commit one that is older than the latest.
    """

    loads: frozenset[str] = frozenset()
    through: datetime = datetime.min

    def __or__(self, other: "Extent") -> "Extent":
        return Extent(self.loads | other.loads, max(self.through, other.through))


class Warehouse:
    """The raw, staging and mart tables.

    `history` registers an existing raw table as external history: its rows count as loaded and are never copied or
    modified. A path is persisted, whereas a DataFrame must be passed again to each instance that reads the raw
    table. If `root` is omitted, the warehouse uses a new temporary directory on the session's shared storage.
    A merge reprocesses the fact table's latest date and the `lookback_days` before it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        history: DataFrame | str | None = None,
        lookback_days: int = LOOKBACK_DAYS,
    ):
        if lookback_days < 0:
            raise ValueError("A negative lookback would keep new dates out of the fact")
        self.spark = cap_partition_sizes(configure(spark))
        self.lookback_days = lookback_days
        self.folder = Folder(spark, root or create_temp_folder(spark, "warehouse"))
        self._given_history = history
        if history is not None:
            self._remember_history(history)
        self.loads = self.table(
            _RAW_TABLE_NAME,
            schemas.RAW | _LOAD_ID_COLUMN,
            ["execution_date", "load_id"],
            ["raw_payload"],
        )
        self.unsound_files = self.log(
            "unsound_files", schemas.INVALID_FILES | _LOAD_ID_COLUMN, ["load_id"]
        )
        self.rejects = self.log(
            "staging_rejects", schemas.REJECTS | {"batch": "string"}, ["batch"]
        )
        self.staging = self._by_snapshot("stg_videos", schemas.STAGING, LOAD_ORDER)
        self.month_ends = self.table(
            "stg_month_ends", schemas.SNAPSHOT | {"month": "date"}, ["month"]
        )
        self.dim_videos = self.table("dim_videos", schemas.DIM_VIDEOS)
        self.dim_channels = self.table("dim_channels", schemas.DIM_CHANNELS)
        self.fact = self._by_snapshot(
            "fct_daily_video_performance", schemas.STORED_FACT, ["revision"]
        )
        self.activity_sketches = self.table(
            "activity_sketches", schemas.ACTIVITY_SKETCHES, ["snapshot_date"]
        )
        self.check_failures = self.table(
            "check_failures", {"check_name": "string", **schemas.FACT}, ["check_name"]
        )
        self.extract_runs = self.log(
            "extract_runs", schemas.EXTRACT_RUNS, ["execution_date", "attempt"]
        )
        self.extract_log = self.log(
            "extract_log", schemas.EXTRACT_LOG, ["execution_date", "attempt"]
        )

    def _by_snapshot(
        self, name: str, columns: Columns, order_by: Sequence[str]
    ) -> KeyedTable:
        path = f"{self.folder.path}/{name}"
        return KeyedTable(
            self.spark,
            path,
            columns,
            ["snapshot_date"],
            keys=schemas.SNAPSHOT_KEY,
            order=order_by,
        )

    def _remember_history(self, history: DataFrame | str) -> None:
        path = Folder(self.spark, history).path if isinstance(history, str) else ""
        if path and not Folder(self.spark, path).exists():
            raise MissingHistoryError(f"There is no raw table at {path}")
        if not self.has_history() or self.folder.read_text(_RAW_HISTORY_NAME) != path:
            self.folder.write_text(_RAW_HISTORY_NAME, path)

    def has_history(self) -> bool:
        return self.folder.exists(_RAW_HISTORY_NAME)

    def _history_path(self) -> str:
        if path := self.folder.read_text(_RAW_HISTORY_NAME):
            return path
        raise MissingHistoryError(
            f"{self.folder.path} has adopted raw rows, and does not know where they lie"
        )

    @cached_property
    def _history(self) -> DataFrame | None:
        if isinstance(self._given_history, DataFrame) or not self.has_history():
            return self._given_history
        return self.spark.read.schema(schemas.to_ddl(schemas.RAW)).parquet(
            self._history_path()
        )

    def table(
        self,
        name: str,
        columns: Columns,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ) -> Table:
        return Table(
            self.spark,
            f"{self.folder.path}/{name}",
            columns,
            partition_by,
            cluster_by=cluster_by,
        )

    def log(self, name: str, columns: Columns, partition_by: Sequence[str]) -> Table:
        return Table(
            self.spark, f"{self.folder.path}/{name}", columns, partition_by, is_log=True
        )

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a derived table with `df` and read it back."""
        table = self.table(name, dict(df.dtypes), partition_by)
        table.replace(df)
        return table.read()

    def publish_load(
        self, pending_dir: str, execution_date: date, ingested_at: datetime
    ) -> None:
        """Commit a fully written directory to the raw table with a single rename. No-op if the load already exists."""
        date_dir = f"{_RAW_TABLE_NAME}/execution_date={execution_date}"
        load_dir = f"{date_dir}/load_id={to_micros(ingested_at)}"
        if not self.folder.exists(load_dir):
            self.folder.make(date_dir)
            self.folder.move(pending_dir, load_dir)

    def quarantine_files(self, invalid_files_df: DataFrame) -> None:
        """Record each load's corrupt files in the quarantine table. Idempotent per load."""
        self.unsound_files.replace_partitions(
            invalid_files_df.withColumn("load_id", epoch_micros(F.col("ingested_at")))
        )

    def raw(self) -> DataFrame:
        """Read the full raw table, including any external history."""
        loads_df = self.loads.read().drop("load_id")
        return (
            loads_df if self._history is None else loads_df.unionByName(self._history)
        )

    def raw_stream(self, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Stream the full raw table, including any external history."""
        loads_df = self.loads.stream(batch_bytes).drop("load_id")
        if not self.has_history():
            return loads_df
        parent, _, name = self._history_path().rpartition("/")
        is_partitioned = bool(
            Folder(self.spark, f"{parent}/{name}").matching("execution_date=*")
        )
        # The streaming file source accepts a single file only through a glob pattern.
        path, partition_by = (
            (f"{parent}/{name}", ["execution_date"])
            if is_partitioned
            else (f"{parent}/{{{name}}}", [])
        )
        return loads_df.unionByName(
            Table(self.spark, path, schemas.RAW, partition_by).stream(batch_bytes)
        )

    def import_raw(self, raw_df: DataFrame) -> None:
        """Copy the loads of another raw table into this one. Re-importing the same rows is idempotent."""
        self.loads.replace_partitions(
            raw_df.withColumn("load_id", epoch_micros(F.col("ingested_at")))
        )

    def extent(self, before: datetime = datetime.max) -> Extent:
        """Return the raw table's extent, optionally limited to data ingested before a given time."""
        partitions = Folder(self.spark, self.loads.path).paths("*/load_id=*")
        loads = frozenset(
            load for load in partitions if _parse_ingested_at(load) < before
        )
        return Extent(loads, min(self._history_end, before - ONE_MICROSECOND))

    def raw_between(self, start: Extent, end: Extent) -> DataFrame:
        """Return the raw rows added between two extents, without reading or listing other load partitions."""
        loads_df = self.loads.read_partitions(end.loads - start.loads).drop("load_id")
        if end.through <= start.through:
            return loads_df
        in_range = F.col("ingested_at").between(
            time_literal(start.through + ONE_MICROSECOND), time_literal(end.through)
        )
        return loads_df.unionByName(self._history.where(in_range))

    def newest_load(self) -> datetime | None:
        """Return the raw table's latest `ingested_at`. Loads use partition names; only external history is scanned."""
        extent = self.extent()
        return (
            None
            if extent == Extent()
            else max([extent.through, *map(_parse_ingested_at, extent.loads)])
        )

    @cached_property
    def _history_end(self) -> datetime:
        max_ingested_at = (
            None
            if self._history is None
            else self._history.agg(F.max("ingested_at")).first()[0]
        )
        return max_ingested_at or datetime.min

    def metrics(self) -> DataFrame:
        """Compute daily metrics from the staging table."""
        return daily_metrics(self.staging.read())

    def facts(self) -> DataFrame:
        """Read the fact table without the `updated_at` audit column."""
        return self.fact.read().drop("updated_at")


def _parse_ingested_at(load: str) -> datetime:
    return from_micros(int(load.rpartition("=")[2]))

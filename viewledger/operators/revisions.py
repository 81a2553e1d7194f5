"""Merge-on-read tables that support small, frequent upserts without rewriting their partitions each time."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.operators.joins import null_safe_key
from viewledger.operators.merge import null_safe_isin, collect_partition_values
from viewledger.operators.snapshots import aggregate_by_key, ordering_struct
from viewledger.storage import Folder, Table

# Compaction threshold. Each pending revision slows reads, but compaction rewrites every affected partition.
REVISIONS_PER_FOLD = 24


@dataclass(frozen=True, kw_only=True)
class KeyedTable(Table):
    """A table with one row per key and a revision log that is merged on read.

    For each key, the row that sorts highest by `order` is current; by default that is the latest revision. The
    table is partitioned by one of its `keys`.
    """

    keys: Sequence[str]
    order: Sequence[str] = ("revision",)

    @property
    def _log(self) -> Table:
        """The revision log. Rows are written in input order, which avoids a shuffle and keeps similar rows together."""
        columns = {**self.columns, "revision": "bigint"}
        return Table(
            self.spark, f"{self.path}.revisions", columns, ["revision"], is_log=True
        )

    def revisions(self) -> list[int]:
        """Return the revision numbers pending compaction."""
        return [int(name.partition("=")[2]) for name in self._log.partitions()]

    def is_due(self) -> bool:
        """Return whether to compact before the next revision. A log with subpartitions cannot be appended to."""
        has_subpartitions = bool(
            Folder(self.spark, self._log.path).paths("revision=*/*=*")
        )
        return has_subpartitions or len(self.revisions()) >= REVISIONS_PER_FOLD

    def revised_files(self) -> list[tuple[date, str]]:
        """Return the distinct (partition date, log file) pairs pending compaction."""
        if not self.revisions():
            return []
        files = self._log.read().select(
            self.partition_by[0], F.input_file_name().alias("file")
        )
        return sorted(map(tuple, files.dropna().distinct().collect()))

    def revised_dates(self) -> set[date]:
        return {day for day, _ in self.revised_files()}

    def dates(self) -> list[date]:
        return sorted(self.revised_dates().union(super().dates()))

    def read(self) -> DataFrame:
        return (
            self._revised(super().read(), self._log.read())
            if self.revisions()
            else super().read()
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows for a small set of keys. The keys are broadcast, so only matching rows are shuffled."""
        join_key = null_safe_key(self.keys)
        lookup_keys = F.broadcast(keys.select(join_key.alias("_key")))
        sources = super().read(), self._log.read()
        return self._revised(
            *(
                df.join(lookup_keys, join_key == F.col("_key"), "left_semi")
                for df in sources
            )
        )

    def read_columns(self, *names: str) -> DataFrame:
        """Read the keys and the given columns. Ordering by revision needs no tie-breakers, so the rest are pruned."""
        required_cols = (
            (*self.keys, *self.order, *names)
            if "revision" in self.order
            else self.columns
        )
        pruned_table = replace(
            self,
            columns={
                name: dtype
                for name, dtype in self.columns.items()
                if name in required_cols
            },
        )
        return pruned_table.read().select(*self.keys, *names)

    def _revised(self, base_df: DataFrame, log_df: DataFrame) -> DataFrame:
        join_key = null_safe_key(self.keys)
        updated_keys = log_df.select(join_key.alias("_key"))
        matched_df = base_df.join(
            updated_keys, join_key == F.col("_key"), "left_semi"
        ).withColumn("revision", F.lit(0))
        latest_row = F.max(ordering_struct(list(self.columns), self.order))
        non_key_cols = (
            latest_row[name].alias(name)
            for name in self.columns
            if name not in self.keys
        )
        merged_df = aggregate_by_key(
            matched_df.unionByName(log_df), self.keys, *non_key_cols
        )
        return base_df.join(
            updated_keys, join_key == F.col("_key"), "left_anti"
        ).unionByName(merged_df)

    def revise(self, rows: DataFrame) -> DataFrame:
        """Upsert rows by appending them to the log, and return them as stored. No other data is read or rewritten."""
        Folder(self.spark, self.path).make()
        revision = max(self.revisions(), default=0) + 1
        self._log.replace_partitions(rows.withColumn("revision", F.lit(revision)))
        return self._log.partition(f"revision={revision}").read()

    def fold(self) -> None:
        """Compact the log into the affected partitions, then clear it. Reads return the same rows at every step."""
        if self.revisions():
            (partition_col,) = self.partition_by
            self.replace_partitions(
                self.read().where(
                    null_safe_isin(
                        partition_col,
                        collect_partition_values(self._log.read(), partition_col),
                    )
                )
            )
            self._log.clear()

    def replace(self, rows: DataFrame, dealt: bool = False) -> None:
        super().replace(rows, dealt)
        self._log.clear()

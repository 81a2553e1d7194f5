"""Shared helpers for corpus operators: session configuration, document ids and sharding."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.llm.arrays import pack, unpack
from viewledger.llm.text import iter_batch_slices
from viewledger.session import configure
from viewledger.storage import materialize
from viewledger.workers import ship_package

MEGABYTE = 1 << 20

_ARROW_BATCH_BYTES = 4 * MEGABYTE
_MAX_PARTITIONS = 100_000
_COUNTERS_PER_ROW = 4096
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_session(spark: SparkSession) -> SparkSession:
    """Configure a session for Python tasks, capping the Arrow batch size to bound their memory use."""
    configure(spark).conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", _ARROW_BATCH_BYTES
    )
    ship_package(spark)
    return spark


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and read it back, cleaning up its shuffle files immediately."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF, "false")
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, codec=None)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def held_out(num_folds: int, fold: int = 2) -> Column:
    """Return whether a row is in the evaluation fold. Rows with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, for operators that use it as a unique key.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts last is kept.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    # Count ids first to avoid shuffling all the text in the common case of no duplicates.
    if docs.groupBy("doc_id").count().where(F.col("count") > 1).isEmpty():
        return docs
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct("text", F.md5(F.to_json("row"))))
    return rows.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid column name collisions. Null text becomes an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inside a lambda, Spark would otherwise recompute it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, slice_bytes: int
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to one size-bounded slice of texts at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in iter_batch_slices(texts, slice_bytes)]
        )

    return F.arrow_udf(apply_in_slices, return_type)


def shard_count(total_size: int, shard_size: int) -> int:
    return max(1, math.ceil(total_size / shard_size))


def repartition_by_shard(rows: DataFrame, key: str, num_shards: int) -> DataFrame:
    """Repartition by a shard key, taking the partition count from `num_shards` rather than the session default."""
    return rows.repartition(min(max(num_shards, 2), _MAX_PARTITIONS), key)


def compute_id_bounds(docs: DataFrame, docs_per_range: int) -> np.ndarray:
    """Split the ids into ranges of about `docs_per_range` documents and return the sorted, inclusive upper bounds."""
    ids = docs.select("doc_id")
    ranges = ids.repartitionByRange(
        shard_count(ids.count(), docs_per_range), "doc_id"
    ).groupBy(F.spark_partition_id())
    return np.sort(
        ranges.agg(F.max("doc_id").alias("last")).toArrow()["last"].to_numpy()
    )


def sum_counters(
    rows: DataFrame, accumulate: Callable[[pa.RecordBatch, np.ndarray], None], size: int
) -> np.ndarray:
    """Sum `size` counters over all rows. `accumulate` adds one batch to the given counter array in place.

    Each task emits its array once, in chunks that are reduced in parallel, so the driver collects only the totals.
    """
    num_chunks = shard_count(size, _COUNTERS_PER_ROW)
    schema = "piece long, counters binary"

    def to_record_batch(table: np.ndarray) -> pa.RecordBatch:
        nonzero_chunks = np.flatnonzero(table.any(axis=1))
        offsets = np.arange(len(nonzero_chunks) + 1) * _COUNTERS_PER_ROW
        return pa.record_batch(
            {
                "piece": nonzero_chunks,
                "counters": pack(table[nonzero_chunks].ravel(), offsets),
            }
        )

    def merge_counters(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        table = np.zeros((num_chunks, _COUNTERS_PER_ROW), np.int64)
        for batch in batches:
            for chunk_id, counters in zip(
                batch["piece"].to_pylist(), unpack(batch["counters"], np.int64)
            ):
                table[chunk_id] += counters
        return table

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((num_chunks, _COUNTERS_PER_ROW), np.int64)
        for batch in batches:
            accumulate(batch, table.ravel()[:size])
        yield to_record_batch(table)

    partial_sums = rows.mapInArrow(count_partition, schema).repartition("piece")
    totals = partial_sums.mapInArrow(
        lambda batches: iter([to_record_batch(merge_counters(batches))]), schema
    )
    return merge_counters(totals.toArrow().to_batches()).ravel()[:size]

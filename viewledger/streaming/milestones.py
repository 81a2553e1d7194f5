"""Track when each video is first observed at or above 1,000 views, 10,000 views, and so on."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewledger.models.staging import parse_raw_rows
from viewledger.operators.revisions import KeyedTable
from viewledger.operators.snapshots import drop_null_rows
from viewledger.storage import BATCH_BYTES
from viewledger.streaming.runner import start_stream
from viewledger.warehouse import Warehouse

THRESHOLDS = [10**exponent for exponent in range(3, 19)]

_NUM_BUCKETS = 8
_RAW_BYTES_PER_TASK = 32 << 20
_CROSSINGS_SCHEMA = (
    "array<struct<milestone: bigint, reached_at: timestamp, view_count: bigint>>"
)


def milestone_table(warehouse: Warehouse) -> KeyedTable:
    """Return the milestone table. All of a video's `crossings` share one row, so a correction can retract one."""
    columns = {"video_id": "string", "crossings": _CROSSINGS_SCHEMA, "bucket": "int"}
    path = f"{warehouse.folder.path}/view_milestones"
    return KeyedTable(
        warehouse.spark, path, columns, ["bucket"], keys=["video_id", "bucket"]
    )


def milestones(warehouse: Warehouse) -> DataFrame:
    """Return one row per video and milestone, excluding milestones already reached at the first observation."""
    return milestone_table(warehouse).read().select("video_id", F.inline("crossings"))


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes to read from the raw table per micro-batch.

    The stateful aggregation has a fixed number of tasks, each of which sorts its entire partition of the batch.
    """
    return min(
        _RAW_BYTES_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions")),
        BATCH_BYTES,
    )


def start_milestones(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track the earliest observation at or above each threshold. Late-arriving data can replace it.

    These observations are held in fixed-size streaming state per video, so a micro-batch needs no table lookup
    and writes only the videos it contains.
    """
    table = milestone_table(warehouse)
    observations_df = drop_null_rows(
        parse_raw_rows(raw, topics=False), "video_id", "extracted_at"
    ).where(F.col("view_count") > 0)
    crossings = F.array_compact(
        F.array(*map(_first_threshold_crossing, THRESHOLDS))
    ).alias("crossings")
    crossings_df = (
        observations_df.groupBy("video_id")
        .agg(crossings)
        .withColumn("bucket", F.pmod(F.hash("video_id"), _NUM_BUCKETS))
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        if table.is_due():
            table.fold()
        table.revise(batch_df)

    return start_stream(
        warehouse, "milestones", crossings_df, write_batch, every, "update"
    )


def _first_threshold_crossing(threshold: int) -> Column:
    observation = F.struct(
        "extracted_at", (-F.col("view_count")).alias("negated_views")
    )
    earliest = F.min(F.when(F.col("view_count") >= threshold, observation))
    crossing = F.struct(
        F.lit(threshold).cast("bigint").alias("milestone"),
        earliest["extracted_at"].alias("reached_at"),
        (-earliest["negated_views"]).alias("view_count"),
    )
    return F.when(earliest["extracted_at"] > F.min("extracted_at"), crossing)

"""Exactly-once streaming ingestion of files from the landing zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewledger.functions.times import time_literal, to_micros
from viewledger.plans.load import load_files
from viewledger.sources.landing import LandingZone
from viewledger.streaming.runner import start_stream
from viewledger.warehouse import Warehouse

_CLAIM_COLUMNS = {
    "object_key": "string",
    "compressed_bytes": "bigint",
    "location": "string",
    "load_id": "bigint",
}


def start_ingest(
    warehouse: Warehouse, landing_zone: LandingZone, every: str | None = None
) -> StreamingQuery:
    """Append new files to the raw table. Corrupt files are quarantined without blocking the others.

    Spark's file source would skip some files, so a rate source acts as the trigger and each micro-batch lists the
    directory as the batch loader does. It claims new files by recording them in `ingested_files`, then loads them.
    The batch timestamp is checkpointed and identifies both the claim and the load, so a retried micro-batch
    reads the same files and appends only the dates it has not yet written.
    """
    claims_table = warehouse.log("ingested_files", _CLAIM_COLUMNS, ["load_id"])

    def load_batch(trigger_df: DataFrame, _: int) -> None:
        batch_time = trigger_df.first().batch_time
        partition = f"load_id={to_micros(batch_time)}"
        if not claims_table.exists(partition):
            new_files_df = landing_zone.files(landing_zone.dates()).join(
                claims_table.read(), "object_key", "left_anti"
            )
            claims_table.replace_partitions(
                new_files_df.withColumn("load_id", F.lit(to_micros(batch_time)))
            )
        if claims_table.exists(partition):
            load_files(
                warehouse,
                claims_table.read_partitions([partition]),
                time_literal(batch_time),
                whole_dates=False,
            )

    rate_df = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    batch_time_df = rate_df.select(
        F.current_timestamp().cast("timestamp_ntz").alias("batch_time")
    )
    return start_stream(warehouse, "ingest", batch_time_df, load_batch, every)

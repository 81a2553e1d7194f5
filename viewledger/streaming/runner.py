"""Helpers for starting streaming queries and replaying stored tables through them."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewledger.concurrency import run_concurrently
from viewledger.storage import (
    BATCH_BYTES,
    Folder,
    Table,
    scratch_scope,
    get_checkpoint_root,
)
from viewledger.warehouse import Warehouse

NUM_DELIVERIES = 3


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query from its checkpoint, triggered at the `every` interval if given, or else with `availableNow`."""

    def write_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            write_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        write_with_cleanup
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.folder.path}/checkpoints/{name}"
    ).start()


def assign_delivery(*columns: str, deliveries: int = NUM_DELIVERIES) -> Column:
    """Assign each row a delivery number by hash, so arrival order is independent of event time."""
    return F.pmod(F.xxhash64(*columns), F.lit(deliveries))


def replay(
    tables: Sequence[DataFrame],
    start_query: Callable[..., StreamingQuery],
    deliveries: int = NUM_DELIVERIES,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Replay stored tables through a streaming query, out of order and split into several deliveries.

    `start_query` takes one streaming DataFrame per table. The query stops after each delivery and is restarted
    from its checkpoint for the next.
    """
    spark = tables[0].sparkSession
    root = Folder(spark, get_checkpoint_root(spark))
    with root.temporary("replay") as name:
        folders = [
            Folder(spark, f"{root.path}/{name}/{index}") for index in range(len(tables))
        ]
        sources = [
            Table(spark, folder.path, dict(table.dtypes))
            for table, folder in zip(tables, folders)
        ]
        streams = [source.stream(batch_bytes) for source in sources]
        for delivery in range(deliveries):
            run_concurrently(
                spark,
                *(
                    partial(_write_delivery, *pair, delivery, deliveries)
                    for pair in zip(tables, folders)
                ),
            )
            start_query(*streams).awaitTermination()


def _write_delivery(
    table: DataFrame, inbox: Folder, delivery: int, deliveries: int
) -> None:
    """Write one delivery to the stream's source directory. Writing all at once would force a sort in each task."""
    delivery_df = table.where(
        assign_delivery(*table.columns, deliveries=deliveries) == delivery
    )
    Table(table.sparkSession, f"{inbox.path}/{delivery}", dict(table.dtypes)).replace(
        delivery_df
    )

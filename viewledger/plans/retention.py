"""Data retention: channel erasure and archiving of old raw rows."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger import schemas
from viewledger.functions.parsing import with_flat_json
from viewledger.models.staging import classify_raw
from viewledger.operators.joins import join_lookup, null_safe_key
from viewledger.operators.snapshots import drop_null_rows
from viewledger.plans.model import run_models
from viewledger.storage import Table, materialize
from viewledger.warehouse import Warehouse

_TIERS_PATH = "raw_videos_tiers"


@dataclass(frozen=True)
class RetentionTiers:
    """The `kept` and `archived` tiers of the raw table, each partitioned by date."""

    kept: Table
    archived: Table

    def rows(self) -> DataFrame:
        """Return the union of both tiers with a `tier` column."""
        kept_df = self.kept.read().withColumn("tier", F.lit("kept"))
        return kept_df.union(self.archived.read().withColumn("tier", F.lit("archived")))

    def report(self) -> dict:
        return {
            tier: {"rows": table.read().count(), "location": table.path}
            for tier, table in vars(self).items()
        }


def archive_raw(warehouse: Warehouse, horizon: date) -> RetentionTiers:
    """Copy the raw table into two tiers. The kept tier alone reproduces the deltas from `horizon` onwards.

    It holds snapshots on or after `horizon`, undated snapshots, and every copy of each video's latest snapshot before
    `horizon`, regardless of age. Malformed rows are assigned by `execution_date`. The raw table is not modified; a
    new warehouse can use the kept tier as its history.
    """
    classified_df = classify_raw(warehouse.raw(), topics=False).select(
        *schemas.REJECTS, *schemas.SNAPSHOT_KEY
    )
    # Sort by video so the payloads compress well in the materialized copy and in both shuffles.
    sorted_df = materialize(classified_df.sortWithinPartitions("video_id"))
    is_valid = F.col("reason").isNull()
    snapshot_date = F.col("snapshot_date")
    is_old_snapshot = (is_valid & (snapshot_date < horizon)).eqNullSafe(True)

    old_df = sorted_df.where(is_old_snapshot).withColumn(
        "video", null_safe_key(["video_id"])
    )
    latest_dates = old_df.groupBy("video").agg(F.max(snapshot_date).alias("anchor"))
    old_df = join_lookup(old_df, latest_dates, ["video"], "inner").select(
        *schemas.RAW, (snapshot_date == F.col("anchor")).alias("is_kept")
    )
    remaining_df = sorted_df.where(~is_old_snapshot).select(
        *schemas.RAW, is_valid | (F.col("execution_date") >= horizon)
    )

    tiered_df = old_df.union(remaining_df).withColumn(
        "tier", F.when(F.col("is_kept"), "kept").otherwise("archived")
    )
    warehouse.table(
        _TIERS_PATH, schemas.RAW | {"tier": "string"}, ["tier", "execution_date"]
    ).replace(tiered_df)
    tier_paths = (f"{_TIERS_PATH}/tier={tier}" for tier in ("kept", "archived"))
    return RetentionTiers(
        *(warehouse.table(path, schemas.RAW, ["execution_date"]) for path in tier_paths)
    )


def erase_channels(warehouse: Warehouse, channels: DataFrame) -> DataFrame:
    """Delete all raw rows for the given `channel_id`s and rebuild every layer from the remaining rows.

    Returns `raw_rows_deleted` per channel. Only the affected load partitions are rewritten. An interrupted run can be
    completed by rerunning it. Landing files, exports and change feeds are not modified.
    """
    if warehouse.has_history():
        raise ValueError(
            "Adopted history is never changed; import it into a new warehouse to erase from it"
        )
    channels = materialize(
        drop_null_rows(channels, "channel_id").select("channel_id").distinct()
    )

    def flag_for_erasure(loads_df: DataFrame) -> DataFrame:
        parsed_df = with_flat_json(
            loads_df, F.col("raw_payload"), {"channel_id": "string"}, "record"
        )
        return join_lookup(
            parsed_df.select("*", "record.*"),
            channels.withColumn("erased", F.col("channel_id")),
            ["channel_id"],
        )

    partition_path = F.concat(
        F.lit("execution_date="),
        F.col("execution_date").cast("string"),
        F.lit("/load_id="),
        "load_id",
    )
    counts = materialize(
        flag_for_erasure(warehouse.loads.read())
        .groupBy(partition_path.alias("load"), "erased")
        .count()
    )
    load_stats = counts.groupBy("load").agg(
        F.count("erased").alias("hits"), F.bool_or(F.isnull("erased")).alias("survives")
    )
    affected_loads = load_stats.where(F.col("hits") > 0).collect()

    loads_to_rewrite = warehouse.loads.read_partitions(
        [row.load for row in affected_loads if row.survives]
    )
    warehouse.loads.replace_partitions(
        flag_for_erasure(loads_to_rewrite).where(F.col("erased").isNull())
    )
    for row in affected_loads:
        if not row.survives:
            warehouse.loads.partition(row.load).clear()
    run_models(warehouse, full_refresh=True)
    warehouse.check_failures.clear()
    warehouse.activity_sketches.clear()

    deleted_counts = counts.groupBy(F.col("erased").alias("channel_id")).agg(
        F.sum("count").alias("raw_rows_deleted")
    )
    return channels.join(deleted_counts, "channel_id", "left").fillna(0)

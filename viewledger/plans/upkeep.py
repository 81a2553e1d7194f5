"""Maintenance jobs: backfill from the landing zone, fact table repair, compaction and export."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger import schemas
from viewledger.models import marts
from viewledger.operators.merge import upsert
from viewledger.plans.load import Load, load_partitions
from viewledger.plans.model import diff_facts, refresh_marts, stamped
from viewledger.plans.stage import refresh_staging
from viewledger.reports.star import build_star_export
from viewledger.schemas import SNAPSHOT_KEY
from viewledger.sources.landing import LandingZone
from viewledger.storage import materialize
from viewledger.warehouse import Warehouse


def backfill(
    warehouse: Warehouse,
    landing: LandingZone,
    start_date: date = date.min,
    end_date: date = date.max,
) -> list[Load]:
    """Load a date range from the landing zone, then rebuild all marts so historical dates are corrected too.

    The service is not called and the landing zone is not modified. The result includes aborted loads.
    Staging has no lookback window and needs no rebuild, so only the newly loaded payloads are parsed.
    """
    loads = load_partitions(warehouse, landing, landing.dates(start_date, end_date))
    refresh_staging(warehouse)
    refresh_marts(warehouse, full_refresh=True)
    return loads


def repair_drift(warehouse: Warehouse, now: datetime | None = None) -> DataFrame:
    """Upsert and return the fact rows that are 'missing' or 'stale' because they fell outside the lookback window.

    Date partitions without drift are not rewritten.
    """
    refresh_staging(warehouse)
    warehouse.fact.fold()
    changes = diff_facts(
        warehouse.facts(), marts.build_fact(warehouse.metrics()), "stored"
    )
    drift_type = F.when(F.col("change_type") == "inserted", "missing").otherwise(
        "stale"
    )
    drift_df = materialize(
        changes.withColumn("change_type", drift_type).withColumnRenamed(
            "change_type", "drift"
        )
    )
    upsert(warehouse.fact, stamped(drift_df.select(*schemas.FACT), now), SNAPSHOT_KEY)
    return drift_df


def compact_raw(warehouse: Warehouse) -> DataFrame:
    """Write `raw_videos_compacted`: the raw table deduplicated within each source file.

    Each row keeps the latest `ingested_at`, so staging selects the same records from either table.
    """
    deduplicated_df = (
        warehouse.raw()
        .groupBy("raw_payload", "execution_date", "source_file")
        .agg(
            F.max("ingested_at").alias("ingested_at"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.count("*").alias("copies"),
        )
    )
    return warehouse.store("raw_videos_compacted", deduplicated_df, ["execution_date"])


def export_star(
    warehouse: Warehouse, fact_df: DataFrame, videos: DataFrame, channels: DataFrame
) -> DataFrame:
    """Overwrite `fact_star_export`: the fact table with current names, partitioned by date for reporting tools."""
    return warehouse.store(
        "fact_star_export",
        build_star_export(fact_df, videos, channels),
        ["snapshot_date"],
    )

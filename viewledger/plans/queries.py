"""Entry points that run each job end to end on a directory of exported tables.

Each function leaves the input directory unchanged, runs in a fresh warehouse, and returns the job's output.
"""

import logging
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger import schemas
from viewledger.concurrency import run_concurrently
from viewledger.dataset import Dataset
from viewledger.defaults import ARCHIVE_CUTOFF, CHECKED_ON, FIRST_RUN_AT
from viewledger.functions.times import time_literal, utc_now
from viewledger.models import marts, staging
from viewledger.operators.joins import null_safe_key
from viewledger.operators.merge import compare_rows
from viewledger.operators.snapshots import union_batches
from viewledger.plans import check, extract, model, retention, stage, upkeep
from viewledger.plans.daily import DailyJob
from viewledger.quality.coverage import roster_coverage
from viewledger.quality.profile import build_profile_sql
from viewledger.schemas import SNAPSHOT_KEY
from viewledger.storage import materialize, create_temp_folder
from viewledger.warehouse import Warehouse

log = logging.getLogger(__name__)


def _run_extraction(spark: SparkSession, data_dir: str) -> extract.Extraction:
    dataset = Dataset(spark, data_dir)
    return extract.extract_snapshots(
        dataset.roster_files, dataset.service, dataset.service.dates()
    )


def _warehouse_from_history(dataset: Dataset) -> Warehouse:
    return Warehouse(dataset.spark, history=dataset.path("raw_videos"))


def _build_warehouse(dataset: Dataset) -> Warehouse:
    warehouse = _warehouse_from_history(dataset)
    model.run_models(warehouse, full_refresh=True)
    return warehouse


def _warehouse_before_second_run(
    spark: SparkSession, data_dir: str, first_run_at: datetime
) -> Warehouse:
    """Build a warehouse with the fact table as of the first run and all loads in staging."""
    warehouse = _warehouse_from_history(Dataset(spark, data_dir))
    stage.refresh_staging(warehouse, before=first_run_at)
    model.refresh_fact(warehouse)
    stage.refresh_staging(warehouse)
    return warehouse


def extract_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from every successful run, before they are written to the landing zone."""
    return _run_extraction(spark, data_dir).records


def extract_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run status, failure stage and record count for each roster and date."""
    return _run_extraction(spark, data_dir).runs.select(*extract.SUMMARY_COLUMNS)


def extract_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every roster entry that fails its run, with the failure stage, so a roster can be fixed in one pass."""
    return _run_extraction(spark, data_dir).failures


def marts_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every layer from scratch and return the fact table."""
    return _build_warehouse(Dataset(spark, data_dir)).facts()


def materialize_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register both views, write both dimensions, and return the row count of each."""
    warehouse = _warehouse_from_history(Dataset(spark, data_dir))
    stage.refresh_staging(warehouse)
    model.publish_views(warehouse)
    model.refresh_dimensions(warehouse)
    layers = {
        "stg_videos": spark.table("stg_videos"),
        "daily_video_metrics": spark.table("daily_video_metrics"),
        "dim_videos": warehouse.dim_videos.read(),
        "dim_channels": warehouse.dim_channels.read(),
    }
    return union_batches(
        *(
            df.select(F.lit(name).alias("layer"), F.count("*").alias("row_count"))
            for name, df in layers.items()
        )
    )


def incremental_fact_build(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Build the fact table from the loads before `first_run_at`, merge in the rest, and return it."""
    warehouse = _warehouse_before_second_run(spark, data_dir, first_run_at)
    model.refresh_fact(warehouse)
    return warehouse.facts()


def fact_change_feed(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Return the rows inserted or changed by the merge in `incremental_fact_build`."""
    return model.refresh_fact_with_feed(
        _warehouse_before_second_run(spark, data_dir, first_run_at)
    )


def incremental_drift_repair(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Repair drift in the fact table produced by `incremental_fact_build` and return the repaired rows."""
    warehouse = _warehouse_before_second_run(spark, data_dir, first_run_at)
    model.refresh_fact(warehouse)
    return upkeep.repair_drift(warehouse)


def quality_gate(
    spark: SparkSession, data_dir: str, today: date = CHECKED_ON
) -> DataFrame:
    """Build the marts and return the failure count for each data quality check."""
    return check.check_results(_build_warehouse(Dataset(spark, data_dir)), today)


def quality_failure_audit(
    spark: SparkSession, data_dir: str, today: date = CHECKED_ON
) -> DataFrame:
    """Build and check the marts, and read back the rows that fail each check."""
    warehouse = _build_warehouse(Dataset(spark, data_dir))
    check.audit_checks(warehouse, today)
    return check.read_check_failures(Warehouse(spark, warehouse.folder.path))


def marts_sql_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, reopen the warehouse by path, and profile each column's null and value counts with SQL."""
    warehouse_path = _build_warehouse(Dataset(spark, data_dir)).folder.path
    return model.run_sql(Warehouse(spark, warehouse_path), build_profile_sql())


def raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the compacted raw table and read it back."""
    return upkeep.compact_raw(_warehouse_from_history(Dataset(spark, data_dir)))


def raw_history_archive(
    spark: SparkSession, data_dir: str, horizon: date = ARCHIVE_CUTOFF
) -> DataFrame:
    """Split the raw table into rows retained for future merges and archived rows, and read both tiers back."""
    tiers = retention.archive_raw(
        _warehouse_from_history(Dataset(spark, data_dir)), horizon
    )
    log.info("Split the raw table at %s: %s", horizon, tiers.report())
    return tiers.rows()


def channel_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the channels that are not in any roster and return the resulting fact table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark)
    warehouse.import_raw(dataset.raw)
    model.run_models(warehouse, full_refresh=True)
    unlisted_channels = roster_coverage(warehouse.staging.read(), dataset.roster).where(
        F.col("status") == "unlisted"
    )
    warehouse.store(
        "erased_channels", retention.erase_channels(warehouse, unlisted_channels)
    )
    return warehouse.facts()


def fact_star_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the fact table with current video and channel names under `root`, and read it back."""
    dataset = Dataset(spark, data_dir)
    return upkeep.export_star(
        Warehouse(spark, root), dataset.fact, dataset.dim_videos, dataset.dim_channels
    )

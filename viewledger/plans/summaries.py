"""Incremental maintenance of the daily active-video sketches, so their report does not rescan the history.

A late or restated snapshot also changes the delta of the video's next snapshot, which can be on any later date. Stored
sketches are therefore valid only before the first date whose staging files have changed since they were built.
"""

import json
import re
from collections import defaultdict
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.models.metrics import daily_metrics
from viewledger.operators.merge import collect_partition_values
from viewledger.plans.stage import history_from
from viewledger.reports.sketches import daily_activity_sketches
from viewledger.storage import Folder, materialize, scratch_scope
from viewledger.warehouse import Warehouse

# Stored inside the table directory so that overwriting the table also removes the checkpoint.
_CHECKPOINT_FILE = "_sources.json"
_STAGED_DATE = re.compile(r"/snapshot_date=(\d{4}-\d\d-\d\d)/[^/]+$")


def activity_sketches(warehouse: Warehouse) -> DataFrame:
    """Return up-to-date sketches, reusing valid stored ones and recomputing the rest. Nothing is written."""
    stored_df = warehouse.activity_sketches.read()
    stale_from = _first_stale_date(warehouse, _staging_partition_digests(warehouse))
    if stale_from is None:
        return stored_df
    return stored_df.where(F.col("snapshot_date") < stale_from).unionByName(
        _build_sketches_since(warehouse, stale_from)
    )


def store_activity_sketches(warehouse: Warehouse) -> date | None:
    """Refresh the stored sketches. Return the first recomputed date, or None if none were stale."""
    table = warehouse.activity_sketches
    digests = _staging_partition_digests(warehouse)
    stale_from = _first_stale_date(warehouse, digests)
    if stale_from is None:
        return None
    with scratch_scope(warehouse.spark):
        sketches = materialize(_build_sketches_since(warehouse, stale_from))
        table.replace_partitions(sketches)
        for day in set(table.dates()) - set(
            collect_partition_values(sketches, "snapshot_date")
        ):
            if day >= stale_from:
                table.partition(f"snapshot_date={day}").clear()
    Folder(warehouse.spark, table.path).write_text(
        _CHECKPOINT_FILE, json.dumps(digests)
    )
    return stale_from


def _build_sketches_since(warehouse: Warehouse, start_date: date) -> DataFrame:
    return daily_activity_sketches(
        daily_metrics(history_from(warehouse, start_date)).where(
            F.col("snapshot_date") >= start_date
        )
    )


def _staging_partition_digests(warehouse: Warehouse) -> dict[str, str]:
    """Hash each date partition's file names. This detects changes because Spark never reuses a file name."""
    digests = defaultdict(sha256)
    for path in sorted(warehouse.staging.read().inputFiles()):
        if match := _STAGED_DATE.search(path):
            digests[match[1]].update(match[0].encode())
    for day, path in warehouse.staging.revised_files():
        digests[str(day)].update(path.rpartition("/")[2].encode())
    return {day: digest.hexdigest() for day, digest in digests.items()}


def _first_stale_date(
    warehouse: Warehouse, current_digests: dict[str, str]
) -> date | None:
    table = warehouse.activity_sketches
    try:
        stored_digests = json.loads(
            Folder(warehouse.spark, table.path).read_text(_CHECKPOINT_FILE)
        )
    except ValueError:
        stored_digests = dict.fromkeys(map(str, table.dates()))
    return min(
        (
            date.fromisoformat(day)
            for day, _ in stored_digests.items() ^ current_digests.items()
        ),
        default=None,
    )

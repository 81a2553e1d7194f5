"""The check job: run data quality checks on the stored marts without modifying them."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.quality.checks import find_failing_rows, quality_gate
from viewledger.storage import scratch_scope
from viewledger.warehouse import Warehouse

log = logging.getLogger(__name__)


class ChecksFailedError(RuntimeError):
    """Raised when at least one data quality check finds failing rows."""


@dataclass(frozen=True)
class CheckReport:
    """Failure counts by check name."""

    failures: dict[str, int]

    @property
    def passed(self) -> bool:
        return not any(self.failures.values())

    def raise_if_failed(self) -> None:
        if not self.passed:
            raise ChecksFailedError(
                ", ".join(
                    f"{name}: {count}" for name, count in self.failures.items() if count
                )
            )


def check_results(warehouse: Warehouse, as_of_date: date) -> DataFrame:
    """Return one row per check, with its failure count in `failures`."""
    return quality_gate(
        warehouse.fact.read(),
        warehouse.dim_videos.read(),
        warehouse.dim_channels.read(),
        as_of_date,
    )


def run_checks(warehouse: Warehouse, as_of_date: date) -> CheckReport:
    """Run all checks, even if some of them fail."""
    report = CheckReport(
        {
            row.check_name: row.failures
            for row in check_results(warehouse, as_of_date).collect()
        }
    )
    log.log(
        logging.INFO if report.passed else logging.WARNING,
        "Check failures on %s: %s",
        as_of_date,
        report.failures,
    )
    return report


def audit_checks(warehouse: Warehouse, as_of_date: date) -> CheckReport:
    """Run all checks and overwrite the `check_failures` table with the failing rows."""
    report = run_checks(warehouse, as_of_date)
    if report.passed:
        warehouse.check_failures.clear()
    else:
        marts = (
            warehouse.facts(),
            warehouse.dim_videos.read(),
            warehouse.dim_channels.read(),
        )
        with scratch_scope(warehouse.spark):
            warehouse.check_failures.replace(find_failing_rows(*marts, as_of_date))
    return report


def read_check_failures(
    warehouse: Warehouse, check_name: str | None = None
) -> DataFrame:
    """Return the failing rows from the last audit, optionally filtered to one check."""
    failures = warehouse.check_failures.read()
    return (
        failures
        if check_name is None
        else failures.where(F.col("check_name") == check_name)
    )

"""The daily run: extract, load, model and check, in that order.

Stages share only the execution date and persisted data, so an interrupted run can be restarted from any
stage. Daily scheduling is left to the scheduler that submits the application.
"""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from time import sleep

from pyspark.sql import DataFrame

from viewledger.plans.check import CheckReport, run_checks
from viewledger.plans.extract import extract_and_land, raise_if_failed
from viewledger.plans.load import Load, load_partition
from viewledger.plans.model import run_models
from viewledger.sources.landing import LandingZone
from viewledger.sources.service import VideoService
from viewledger.storage import scratch_scope
from viewledger.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("extract", "load", "model", "check")
RETRY_WAIT_SECONDS = 300


@dataclass(frozen=True)
class DailyReport:
    """Results of the stages that ran: the per-roster extraction runs, the load and the checks."""

    runs: DataFrame | None
    load: Load | None
    checks: CheckReport | None

    def raise_if_failed(self) -> None:
        """Raise if a roster's extraction or a check failed. Neither failure aborts the daily run itself."""
        if self.runs is not None:
            raise_if_failed(self.runs)
        if self.checks is not None:
            self.checks.raise_if_failed()


@dataclass(frozen=True)
class DailyJob:
    """The daily pipeline for one warehouse. Only the extract stage needs `rosters` and a `service`."""

    warehouse: Warehouse
    landing: LandingZone
    rosters: DataFrame | None = None
    service: VideoService | None = None
    retry_wait_seconds: float = RETRY_WAIT_SECONDS

    def run(
        self, execution_date: date, stages: Collection[str] = STAGES
    ) -> DailyReport:
        """Run the stages for one date. A stage that raises is retried once; a second failure aborts the run.

        A failed roster lands no data but does not abort the run. Checks run after the marts are written and
        do not roll them back.
        """
        if unknown := set(stages) - set(STAGES):
            raise ValueError(f"Unknown stages: {', '.join(sorted(unknown))}")
        if "extract" in stages and (self.rosters is None or self.service is None):
            raise ValueError("The extract stage needs rosters and a service")
        actions = {
            "extract": lambda: self._extract(execution_date),
            "load": lambda: load_partition(
                self.warehouse, self.landing, execution_date
            ),
            "model": lambda: run_models(self.warehouse),
            "check": lambda: run_checks(self.warehouse, execution_date),
        }
        results = {
            name: self._with_one_retry(name, action)
            for name, action in actions.items()
            if name in stages
        }
        return DailyReport(
            results.get("extract"), results.get("load"), results.get("check")
        )

    def _extract(self, execution_date: date) -> DataFrame:
        with scratch_scope(self.warehouse.spark):
            return extract_and_land(
                self.landing,
                self.rosters,
                self.service,
                [execution_date],
                warehouse=self.warehouse,
            )

    def _with_one_retry[T](self, stage: str, action: Callable[[], T]) -> T:
        log.info("Starting the %s stage", stage)
        try:
            return action()
        except Exception:
            log.exception(
                "The %s stage failed; trying once more in %s seconds",
                stage,
                self.retry_wait_seconds,
            )
        sleep(self.retry_wait_seconds)
        return action()

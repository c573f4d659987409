"""Shared job utilities: run results, resumable multi-stage runs and recovery drills."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cuadre.sources.folders import OwnedFolder
from cuadre.sources.warehouse import Release, Warehouse

logger = logging.getLogger("cuadre")

# Name under which a multi-stage run returns one :func:`build_control_row` row per output.
CONTROL_TOTALS = "control_totals"

# Failure injection points reached after a job has written all its files.
BEFORE_RELEASE = "just before the release"
AFTER_RELEASE = "just after the release"


@dataclass(frozen=True)
class RunResult:
    """The result of a job run. ``tables`` holds its output, whether or not it was published."""

    job: str
    figures: Mapping[str, int]
    tables: Mapping[str, DataFrame]
    refusals: tuple[str, ...] = ()

    @property
    def published(self) -> bool:
        """Whether the output tables are visible to readers."""
        return not self.refusals


def report(
    job: str, release: Release, tables: Mapping[str, DataFrame], **metrics: int
) -> RunResult:
    """Log the status and metrics of a finished release and return them as the job's result."""
    summary = ", ".join(f"{name}={value}" for name, value in metrics.items())
    if release.refusals:
        logger.warning("%s refused (%s): %s", job, summary, "; ".join(release.refusals))
    else:
        logger.info("%s published (%s)", job, summary)
    return RunResult(job, metrics, tables, tuple(release.refusals))


def build_control_row(
    name: str, year: int, df: DataFrame, control_total: Column
) -> DataFrame:
    """Summarize an output table in one row for reconciliation across runs and tables."""
    return df.agg(
        F.lit(name).alias("output_name"),
        F.lit(year).alias("report_year"),
        F.count("*").alias("row_count"),
        control_total.alias("control_total"),
    )


def run_stages(
    warehouse: Warehouse,
    run_name: str,
    arguments: str,
    input_fingerprint: str | None,
    stages: Mapping[str, Callable[[], RunResult]],
) -> dict[str, RunResult]:
    """Run stages in order and return their results. Stages skipped on resume have no tables.

    An interrupted run resumes after its last completed stage if ``arguments`` and
    ``input_fingerprint`` are unchanged. It starts from the beginning if there is no fingerprint or
    the previous run completed. Every stage must be idempotent.
    """
    key = [arguments, input_fingerprint]
    checkpoint = warehouse.mark(run_name)
    can_resume = (
        input_fingerprint is not None and checkpoint and checkpoint.get("key") == key
    )
    finished = dict(checkpoint["finished"]) if can_resume else {}
    results = {}
    if checkpoint and not can_resume:
        # Clear the stale checkpoint: if the first stage publishes and then fails, its output must
        # not be attributed to the earlier run.
        with warehouse.release() as release:
            release.mark(run_name, None)
    for name, stage in stages.items():
        if name in finished:
            logger.info("%s: stage %s finished before the stop", run_name, name)
            results[name] = RunResult(name, {}, {}, tuple(finished[name]))
            continue
        results[name] = stage()
        finished[name] = results[name].refusals
        with warehouse.release() as release:
            in_progress = len(finished) < len(stages)
            release.mark(
                run_name, {"key": key, "finished": finished} if in_progress else None
            )
    return results


class SimulatedFailure(Exception):
    """Raised to abort the first attempt of a recovery drill."""


class FaultInjectingWarehouse(Warehouse):
    """A warehouse over the same tables that simulates a job failure at ``failure_point``.

    The failure point is a table about to be written, ``BEFORE_RELEASE`` or ``AFTER_RELEASE``.
    """

    def __init__(self, warehouse: Warehouse, failure_point: str) -> None:
        super().__init__(warehouse.spark, warehouse.root.path)
        self._stop_at = failure_point

    def new_folder(self, table: str, schema: StructType) -> OwnedFolder:
        if table == self._stop_at:
            raise SimulatedFailure(f"stopped before writing {table}")
        return super().new_folder(table, schema)

    def _publish(self, contents: Any) -> None:
        if self._stop_at != BEFORE_RELEASE:
            super()._publish(contents)
        if self._stop_at in (BEFORE_RELEASE, AFTER_RELEASE):
            raise SimulatedFailure(f"stopped {self._stop_at}")

    def _discard(self, release: Release) -> None:
        """Skip cleanup to simulate a killed job leaving its files behind."""


def run_recovery_drill(
    job: Callable[[Warehouse], RunResult], warehouse: Warehouse, stop_before: str
) -> RunResult:
    """Test recovery by failing a job just before it writes the given table, then rerunning it."""
    try:
        job(FaultInjectingWarehouse(warehouse, stop_before))
    except SimulatedFailure as exc:
        logger.info("drill: %s; starting again", exc)
    else:
        raise RuntimeError(
            f"the drill was void, because the job never wrote {stop_before}"
        )
    return job(warehouse)

"""Shared job utilities: run timestamps, data quality enforcement, and the job result type."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from giftledger.operators.checks import CheckResult
from giftledger.schemas import AGGREGATED_AT
from giftledger.sources import quality_log
from giftledger.sources.named import TableLocation

logger = logging.getLogger(__name__)

CONCURRENT_WRITES = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


class ChecksFailedError(RuntimeError):
    """Raised when at least one data quality check fails, after all results have been logged."""

    def __init__(self, phase: str, failed_checks: Sequence[CheckResult]):
        self.failed = list(failed_checks)
        details = "; ".join(
            f"{result.title} ({result.detail})" for result in failed_checks
        )
        super().__init__(f"{phase}: {details}")


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(UTC)


@dataclass(frozen=True)
class JobRun:
    """Context for a single execution of a job or pipeline.

    Attributes:
        log: The path of the quality log, or the catalog schema that contains it.
        fail_on_checks: Whether to fail the job after logging a failed check.
        started_at: The UTC start time, used as the audit timestamp for all rows in the run.
    """

    spark: SparkSession
    log: TableLocation
    fail_on_checks: bool = True
    started_at: datetime = field(default_factory=utc_now)

    def stamp(self, df: DataFrame, column: str = AGGREGATED_AT) -> DataFrame:
        """Add the run's start timestamp to ``df`` as ``column``."""
        return df.withColumn(column, lit(self.started_at))

    def record(
        self,
        phase: str,
        check_results: Sequence[CheckResult],
        checked_at: datetime | None = None,
    ) -> None:
        """Append all ``check_results`` to the quality log, then raise or warn on failures.

        Raises:
            ChecksFailedError: If any check failed and ``fail_on_checks`` is set.
        """
        quality_log.append(
            self.spark,
            self.log,
            check_results,
            phase,
            self.started_at,
            checked_at or utc_now(),
        )
        failed_checks = [result for result in check_results if not result.passed]
        if failed_checks and self.fail_on_checks:
            raise ChecksFailedError(phase, failed_checks)
        for result in failed_checks:
            logger.warning(
                "%s: check failed: %s (%s)", phase, result.title, result.detail
            )


@dataclass(frozen=True)
class JobResult:
    """A job's stored output tables, data quality check results, and metrics."""

    tables: Mapping[str, DataFrame] = field(default_factory=dict)
    outcomes: Sequence[CheckResult] = ()
    metrics: Mapping[str, object] = field(default_factory=dict)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply ``func`` to independent items in a thread pool so their Spark jobs run concurrently."""
    with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(func), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}

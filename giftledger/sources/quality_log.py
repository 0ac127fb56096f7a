"""Append-only log of data quality check results, shared by all jobs."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from giftledger.operators.checks import CheckResult
from giftledger.sources.catalog import QUALITY_LOG
from giftledger.sources.named import TableLocation, Schema
from giftledger.sources.summaries import create_summary_df
from giftledger.sources.tables import append_table


def _format_utc_timestamp(timestamp: datetime) -> str:
    return timestamp.astimezone(UTC).replace(tzinfo=None).isoformat(sep=" ")


def append(
    spark: SparkSession,
    location: TableLocation,
    results: Sequence[CheckResult],
    phase: str,
    run_start: datetime,
    checked_at: datetime,
) -> None:
    """Append one row per check result, as a single file, to the log at a path or in a schema."""
    run_metadata = (
        _format_utc_timestamp(checked_at),
        phase,
        _format_utc_timestamp(run_start),
    )
    entries = [
        (r.title, r.status, r.detail, *run_metadata, r.observed) for r in results
    ]
    entries_df = create_summary_df(
        spark, entries, f"{QUALITY_LOG.schema}, observed bigint"
    )
    append_table(
        entries_df,
        QUALITY_LOG.path(location) if isinstance(location, Schema) else location,
    )
    QUALITY_LOG.register(entries_df, location)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read the log with schema merging. Columns added later are null in older entries."""
    log_df = spark.read.option("mergeSchema", True).parquet(path)
    if "observed" in log_df.columns:
        return log_df
    return log_df.withColumn("observed", lit(None).cast("bigint"))

"""Ingest source CSV files into the bronze table."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, when

from giftledger.functions.parsing import parse_date
from giftledger.operators.checks import CheckResult
from giftledger.plans.run import JobResult, JobRun
from giftledger.schemas import (
    INGESTED_AT,
    LINEAGE_COLUMNS,
    SOURCE_FIELDS,
    SOURCE_FILE,
    string_columns_ddl,
)
from giftledger.sources import files, landing, tables
from giftledger.sources.catalog import RAW_CONTRIBUTIONS
from giftledger.sources.named import TableLocation

BUCKET = "bucket"
RESCUE = "rescue"


def year_bucket() -> Column:
    """Return the four-digit year of the fiscal date, or ``rescue`` if the date is invalid."""
    raw_date = col("fiscal_election_date")
    return when(parse_date(raw_date).isNotNull(), raw_date.substr(1, 4)).otherwise(
        RESCUE
    )


def read_year_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the output of :func:`split_by_year`, including the ``bucket`` partition column."""
    reader = spark.read.schema(string_columns_ddl([*SOURCE_FIELDS, BUCKET]))
    return reader.options(**landing.CSV_DIALECT).csv(base_dir)


def split_by_year(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    encoding: str = landing.SOURCE_ENCODING,
) -> JobResult:
    """Partition the source CSV by fiscal year into UTF-8 CSV files with headers.

    Values are unchanged. Records without a valid fiscal date go to ``bucket=rescue``. There is no
    shuffle, so each year is written by the same tasks that read it, regardless of its size. The
    result's ``manifest`` holds the number of records written to each partition.
    """
    source_df = landing.read_by_position(spark, source_path, encoding).drop(SOURCE_FILE)
    landing.overwrite_csv(
        source_df.withColumn(BUCKET, year_bucket()), output_dir, [BUCKET]
    )
    manifest_df = (
        read_year_buckets(spark, output_dir)
        .groupBy(BUCKET)
        .agg(count("*").alias("row_count"))
    )
    return JobResult({"manifest": manifest_df})


def files_of_years(
    spark: SparkSession, base_dir: str, years: Iterable[int]
) -> list[str]:
    """List the UTF-8 CSV files that :func:`split_by_year` wrote to ``base_dir`` for ``years``."""
    partition_dirs = (f"{base_dir}/{BUCKET}={year:04}" for year in years)
    paths = (
        f"{directory}/{name}"
        for directory in partition_dirs
        for name in files.list_names(spark, directory)
    )
    return [path for path in paths if path.endswith(".csv")]


def ingest_bronze(
    run: JobRun,
    sources: landing.Paths,
    bronze: TableLocation,
    encoding: str = landing.SOURCE_ENCODING,
) -> JobResult:
    """Overwrite the bronze table with all records from ``sources`` as raw strings.

    ``sources`` is a landing directory or a list of files and directories; duplicate paths are read
    once. The new table is staged and validated before it replaces the existing one.
    """
    paths = [sources] if isinstance(sources, str) else sorted(set(sources))
    reader = landing.read_by_header if paths else landing.read_by_position
    observation = Observation()
    raw_df = run.stamp(reader(run.spark, paths, encoding), INGESTED_AT)
    raw_df = raw_df.observe(observation, count("*").alias("records"))

    with tables.staged_table(raw_df, RAW_CONTRIBUTIONS.path(bronze)) as staged_df:
        rows_read = observation.get["records"]
        rows_written = staged_df.count()
        columns = staged_df.columns
        mismatched_columns = sorted(set(columns) ^ {*SOURCE_FIELDS, *LINEAGE_COLUMNS})
        check_results = [
            CheckResult(
                "rows_written",
                rows_written == rows_read,
                rows_written,
                f"{rows_written} of {rows_read} records",
            ),
            CheckResult(
                "columns",
                not mismatched_columns,
                len(columns),
                f"missing or unknown: {mismatched_columns}",
            ),
        ]
        run.record("ingestion", check_results)
    RAW_CONTRIBUTIONS.register(staged_df, bronze)

    output_tables = {RAW_CONTRIBUTIONS.name: RAW_CONTRIBUTIONS.read(run.spark, bronze)}
    return JobResult(
        output_tables, check_results, {"rows": rows_written, "columns": len(columns)}
    )

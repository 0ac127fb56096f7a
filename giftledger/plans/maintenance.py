"""Rewrite star schema tables in place. An interrupted rewrite leaves the previous version intact."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Observation, SparkSession
from pyspark.sql.functions import col, expr, struct

from giftledger.functions.text import canonical_label, quoted
from giftledger.operators import cleaning, donors, profiles
from giftledger.operators.relational import string_columns
from giftledger.plans.run import JobResult, run_concurrently
from giftledger.schemas import PARTY, RECEIVED_DATE
from giftledger.sources import layout, tables
from giftledger.sources.catalog import (
    CONTRIBUTIONS,
    CONTRIBUTORS,
    RECIPIENTS,
    REPAIR_REPORT,
    STAR_TABLES,
    Table,
)
from giftledger.sources.summaries import create_summary_df


def _repair_table(spark: SparkSession, table: Table, silver: str) -> list[tuple]:
    """Repair one table's encoding, count changes during the write, and return its report rows."""
    df = tables.read_table(spark, table.path(silver))
    if table is CONTRIBUTIONS:
        # A scan combines small files in arbitrary order, so the table must be reclustered by date.
        df = layout.by_range(df, RECEIVED_DATE, spread_by=table.key)
    columns = string_columns(df)
    observation = Observation()
    change_count_exprs = (
        expr(f"count_if({name} <> _stored.{name}) AS {name}")
        for name in map(quoted, columns)
    )
    repaired_df = (
        df.withColumn("_stored", struct(*map(quoted, columns)))
        .transform(cleaning.repair_all_strings)
        .observe(observation, *change_count_exprs)
        .drop("_stored")
    )
    profile_df = profiles.profile_text_quality(
        {table.name: table.replace(repaired_df, silver)}
    )
    column_stats = {
        row.column_name: (row.broken_rows, row.distinct_values)
        for row in profile_df.collect()
    }
    return [
        (table.name, name, count, *column_stats.get(name, (0, 0)))
        for name, count in observation.get.items()
    ]


def repair_stored_encoding(spark: SparkSession, silver: str) -> JobResult:
    """Repair encoding errors in all star schema string columns and report any that remain.

    No rows are added or dropped, and keys are not recomputed. The ``verdict`` metric is ``clean``
    if no corrupted characters remain and ``broken`` otherwise. Per-column statistics are written
    to ``repair_report`` in ``silver``.
    """
    table_reports = run_concurrently(
        spark, lambda table: _repair_table(spark, table, silver), STAR_TABLES
    )
    report_rows = [row for rows in table_reports.values() for row in rows]
    corrupted_counts = {
        f"{table}.{column}": count
        for table, column, _, count, _ in report_rows
        if count
    }
    report_df = REPAIR_REPORT.replace(
        create_summary_df(spark, report_rows, REPAIR_REPORT.schema), silver
    )
    return JobResult(
        {REPAIR_REPORT.name: report_df},
        metrics={
            "verdict": "broken" if corrupted_counts else "clean",
            "broken_rows": corrupted_counts,
        },
    )


def canonicalize_stored_cities(spark: SparkSession, silver: str) -> JobResult:
    """Uppercase the cities in the contributors table and normalize variants of Montréal."""
    contributors_df = tables.read_table(spark, CONTRIBUTORS.path(silver))
    updated_df = CONTRIBUTORS.replace(
        donors.canonicalize_cities(contributors_df), silver
    )
    return JobResult({CONTRIBUTORS.name: updated_df})


def canonicalize_stored_parties(
    spark: SparkSession,
    silver: str,
    rules: Iterable[tuple[Sequence[str], str]] = cleaning.ACCENTED_PARTY_RULES,
) -> JobResult:
    """Normalize each stored recipient's party using the first rule whose substrings all match.

    The result's ``parties`` table holds the recipient count per party after the rewrite.
    """
    recipients_df = tables.read_table(spark, RECIPIENTS.path(silver))
    normalized_df = recipients_df.withColumn(PARTY, canonical_label(col(PARTY), rules))
    updated_df = RECIPIENTS.replace(normalized_df, silver)
    return JobResult(
        {RECIPIENTS.name: updated_df, "parties": updated_df.groupBy(PARTY).count()}
    )


def cluster_contributions(
    spark: SparkSession, silver: str, output_dir: str | None = None
) -> JobResult:
    """Cluster the fact table by received date, writing in place or to ``output_dir``."""
    contributions_df = tables.read_table(spark, CONTRIBUTIONS.path(silver))
    clustered_df = layout.by_range(
        contributions_df, RECEIVED_DATE, spread_by=CONTRIBUTIONS.key
    )
    return JobResult(
        {CONTRIBUTIONS.name: CONTRIBUTIONS.replace(clustered_df, output_dir or silver)}
    )

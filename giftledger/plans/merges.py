"""Upsert newly loaded filings into the dimension tables without a full rebuild."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if

from giftledger.operators import cleaning, history, modelling
from giftledger.plans.run import JobResult, run_concurrently
from giftledger.schemas import PARTY
from giftledger.sources import tables
from giftledger.sources.catalog import (
    CONTRIBUTORS,
    ELECTORAL_EVENTS,
    PARTY_HISTORY,
    RECIPIENTS,
    Table,
    table_path,
)

REPORT = "merge_report"


def _merge(
    table: Table,
    incoming_df: DataFrame,
    silver: str,
    previous_columns: Mapping[str, str] | None = None,
) -> JobResult:
    """Write merged rows and actions to ``<table>_merge_report``, then overwrite the table from it.

    The join runs once, and merge actions are counted during the write. The dimension is replaced
    atomically, so an interruption leaves either the old or the new table. The upsert is
    idempotent.
    """
    existing_df = table.read_or_empty(incoming_df.sparkSession, silver)
    merged_df = modelling.merge_dimension(
        existing_df, incoming_df, table.key, previous_columns
    )
    observation = Observation()
    action_col = col("merge_action")
    observed_df = merged_df.observe(
        observation,
        *(count_if(action_col == name).alias(name) for name in modelling.MERGE_ACTIONS),
    )
    report_df = tables.replace_table(
        observed_df, table_path(silver, f"{table.name}_{REPORT}")
    )
    return JobResult(
        {
            table.name: table.replace(report_df.select(*existing_df.columns), silver),
            REPORT: report_df,
        },
        metrics={name: count for name, count in observation.get.items() if count},
    )


def merge_contributors(filings: DataFrame, silver: str) -> JobResult:
    """Upsert contributors from bronze ``filings``, using each contributor's latest filing."""
    return _merge(CONTRIBUTORS, modelling.contributor_dimension(filings), silver)


def merge_recipients(filings: DataFrame, silver: str) -> JobResult:
    """Upsert recipients from bronze ``filings``. The merge report includes the previous party."""
    incoming_df = modelling.recipient_dimension(filings)
    return _merge(RECIPIENTS, incoming_df, silver, {"previous_party": PARTY})


def merge_events(filings: DataFrame, silver: str) -> JobResult:
    """Upsert electoral events from bronze ``filings``."""
    return _merge(ELECTORAL_EVENTS, modelling.event_dimension(filings), silver)


def merge_dimensions(
    filings: DataFrame,
    silver: str,
    dimension_values: modelling.RawDimensionValues | None = None,
) -> JobResult:
    """Upsert all three dimensions and report row counts per dimension and merge action.

    Args:
        dimension_values: Precomputed raw dimension values from ``filings``. If provided, only the
            contributor merge needs to scan ``filings``.
    """
    recipients_df, events_df = dimension_values or (filings, filings)
    jobs = {
        CONTRIBUTORS.name: partial(merge_contributors, filings),
        RECIPIENTS.name: partial(merge_recipients, recipients_df),
        ELECTORAL_EVENTS.name: partial(merge_events, events_df),
    }
    results = run_concurrently(
        filings.sparkSession, lambda name: jobs[name](silver), jobs
    )
    return JobResult(
        tables={name: result.tables[name] for name, result in results.items()},
        metrics={name: result.metrics for name, result in results.items()},
    )


def write_party_history(
    filings: DataFrame,
    silver: str,
    rules: Iterable[tuple[Sequence[str], str]] = cleaning.ACCENTED_PARTY_RULES,
) -> JobResult:
    """Rebuild the recipient party history table from the full set of bronze ``filings``."""
    history_df = PARTY_HISTORY.replace(
        history.build_party_history(filings, rules), silver
    )
    return JobResult({PARTY_HISTORY.name: history_df})

"""Sandbox runs that preview each batch job's output for a directory of input tables.

A sandbox run executes the full job but writes to a new directory under ``spark.checkpoint.dir``.
Jobs that overwrite their input operate on a copy. Failed checks are logged in the sandbox and do
not abort the run.
"""

import uuid
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from giftledger.operators import checks, donors, profiles
from giftledger.operators.reports import CURRENT_YEARS
from giftledger.plans import (
    compliance,
    gold,
    maintenance,
    merges,
    named_rebuild,
    new_filings,
    publishing,
    silver,
)
from giftledger.plans.run import JobRun, run_concurrently
from giftledger.schemas import (
    AGGREGATED_AT,
    INGESTED_AT,
    PARTY,
    RECIPIENT_ID,
    TRANSFORMED_AT,
)
from giftledger.sources import quality_log
from giftledger.sources.catalog import (
    COMPLIANCE_FLAGS,
    CONTRIBUTIONS,
    CONTRIBUTORS,
    DASHBOARD_MANIFEST,
    DISCLOSURE_LIST,
    ELECTORAL_EVENTS,
    PARTY_HISTORY,
    QUALITY_LOG,
    RAW_CONTRIBUTIONS,
    RECIPIENTS,
    REPAIR_REPORT,
    STAR_TABLES,
    Table,
)
from giftledger.sources.named import Schema
from giftledger.sources.scratch import materialize, new_scratch_path
from giftledger.star import Star

# Timestamp for entries appended to the sandbox copy of the log, fixed to keep runs deterministic.
SANDBOX_LOG_TIME = datetime(2027, 1, 1, tzinfo=UTC)


def trial(spark: SparkSession) -> tuple[JobRun, str]:
    """Return a run that tolerates failed checks, and a new directory for its output and log."""
    sandbox_dir = new_scratch_path(spark, "trial")
    return (
        JobRun(spark, QUALITY_LOG.path(sandbox_dir), fail_on_checks=False),
        sandbox_dir,
    )


def _create_sandbox_run(
    spark: SparkSession, data_dir: str, *tables: Table
) -> tuple[JobRun, str]:
    run, sandbox_dir = trial(spark)
    run_concurrently(
        spark,
        lambda table: table.replace(table.read(spark, data_dir), sandbox_dir),
        tables,
    )
    return run, sandbox_dir


def transform_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the bronze table and return the fact table."""
    run, sandbox_dir = trial(spark)
    fact_df = silver.transform_silver(run, data_dir, sandbox_dir).tables[
        CONTRIBUTIONS.name
    ]
    return fact_df.drop(INGESTED_AT, TRANSFORMED_AT)


def clean_silver_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the contributor table in place and return it."""
    run, sandbox_dir = _create_sandbox_run(spark, data_dir, CONTRIBUTORS)
    return silver.clean_contributors(run, sandbox_dir).tables[CONTRIBUTORS.name]


def validate_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the star schema's row counts and keys, then log and return the 15 check results."""
    run, _ = trial(spark)
    silver.validate_star(run, Star.read(spark, data_dir))
    return quality_log.read(spark, run.log).selectExpr(
        "split_part(check_name, ': ', 1) AS check_name",
        "split_part(check_name, ': ', 2) AS target",
        "observed",
        "status",
    )


def aggregate_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five gold aggregates and return the results of their nine quality checks."""
    run, sandbox_dir = trial(spark)
    gold.aggregate_gold(run, Star.read(spark, data_dir), sandbox_dir)
    return quality_log.read(spark, run.log).select("check_name", "status", "observed")


def apply_compliance_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the compliance flags and the disclosure list, and return the flags."""
    run, sandbox_dir = trial(spark)
    result = compliance.apply_compliance_rules(
        run, Star.read(spark, data_dir), sandbox_dir
    )
    return result.tables[COMPLIANCE_FLAGS.name].drop(AGGREGATED_AT)


def disclosure_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the list of donors above the disclosure threshold."""
    run, sandbox_dir = trial(spark)
    result = compliance.write_disclosure_list(
        run, Star.read(spark, data_dir), sandbox_dir
    )
    return result.tables[DISCLOSURE_LIST.name].drop(AGGREGATED_AT)


def publish_dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard datasets for the current years and return their row counts."""
    _, sandbox_dir = trial(spark)
    result = publishing.publish_dashboard(
        Star.read(spark, data_dir), sandbox_dir, CURRENT_YEARS
    )
    return result.tables[DASHBOARD_MANIFEST.name]


def publish_masked_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the masked donor and top-donor tables, and return the donor table."""
    _, sandbox_dir = trial(spark)
    return publishing.publish_donors(Star.read(spark, data_dir), sandbox_dir).tables[
        CONTRIBUTORS.name
    ]


def repair_stored_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the star schema's text in place and report changes and remaining errors by column."""
    _, sandbox_dir = _create_sandbox_run(spark, data_dir, *STAR_TABLES)
    return maintenance.repair_stored_encoding(spark, sandbox_dir).tables[
        REPAIR_REPORT.name
    ]


def canonicalize_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonicalize city names in place and return each donor's city with a change flag."""
    _, sandbox_dir = _create_sandbox_run(spark, data_dir, CONTRIBUTORS)
    updated_df = maintenance.canonicalize_stored_cities(spark, sandbox_dir).tables[
        CONTRIBUTORS.name
    ]
    return donors.city_changes(CONTRIBUTORS.read(spark, data_dir), updated_df)


def repair_stored_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonicalize party labels in place and return each recipient's old and new label."""
    _, sandbox_dir = _create_sandbox_run(spark, data_dir, RECIPIENTS)
    updated_df = maintenance.canonicalize_stored_parties(spark, sandbox_dir).tables[
        RECIPIENTS.name
    ]
    previous_df = RECIPIENTS.read(spark, data_dir).selectExpr(
        RECIPIENT_ID, f"{PARTY} AS previous_party"
    )
    return updated_df.join(previous_df, RECIPIENT_ID).selectExpr(
        RECIPIENT_ID,
        PARTY,
        "previous_party",
        f"{PARTY} IS DISTINCT FROM previous_party AS is_changed",
    )


def recipient_party_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each recipient's party affiliation periods."""
    _, sandbox_dir = trial(spark)
    filings_df = RAW_CONTRIBUTIONS.read(spark, data_dir)
    return merges.write_party_history(filings_df, sandbox_dir).tables[
        PARTY_HISTORY.name
    ]


def apply_new_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bronze table into the star schema as one batch and return restated party totals."""
    run, sandbox_dir = _create_sandbox_run(spark, data_dir, *STAR_TABLES)
    with Star.read(spark, sandbox_dir).shared() as star:
        gold.write_aggregates(run, star, sandbox_dir)
        compliance.apply_compliance_rules(run, star, sandbox_dir)
    filings_df = RAW_CONTRIBUTIONS.read(spark, data_dir)
    return new_filings.apply_filings(run, filings_df, sandbox_dir, sandbox_dir).tables[
        new_filings.RESTATEMENT
    ]


def rebuild_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold catalog tables in new schemas and return row counts and amounts."""
    _, sandbox_dir = trial(spark)
    prefix = f"trial_{uuid.uuid4().hex}"
    layers = named_rebuild.LayerSchemas._make(
        Schema.open(spark, f"{prefix}_{layer}", f"{sandbox_dir}/{layer}")
        for layer in named_rebuild.LayerSchemas._fields
    )
    try:
        RAW_CONTRIBUTIONS.replace(
            RAW_CONTRIBUTIONS.read(spark, data_dir), layers.bronze
        )
        result = named_rebuild.rebuild_named(layers, fail_on_checks=False)
        return materialize(
            result.tables[named_rebuild.RECONCILIATION], "figures", sandbox_dir
        )
    finally:
        for schema in layers:
            spark.sql(f"DROP SCHEMA {schema.name} CASCADE")


def cluster_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table clustered by received date and return a monthly summary of it."""
    _, sandbox_dir = trial(spark)
    result = maintenance.cluster_contributions(spark, data_dir, sandbox_dir)
    return profiles.gifts_per_month(result.tables[CONTRIBUTIONS.name])


def merge_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert donors from the bronze table and return every donor with its merge outcome."""
    _, sandbox_dir = _create_sandbox_run(spark, data_dir, CONTRIBUTORS)
    filings_df = RAW_CONTRIBUTIONS.read(spark, data_dir)
    return merges.merge_contributors(filings_df, sandbox_dir).tables[merges.REPORT]


def merge_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the bronze table's recipients and return every recipient with its previous party."""
    _, sandbox_dir = _create_sandbox_run(spark, data_dir, RECIPIENTS)
    filings_df = RAW_CONTRIBUTIONS.read(spark, data_dir)
    return merges.merge_recipients(filings_df, sandbox_dir).tables[merges.REPORT]


def merge_electoral_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert events from the bronze table and return every event with its merge outcome."""
    _, sandbox_dir = _create_sandbox_run(spark, data_dir, ELECTORAL_EVENTS)
    filings_df = RAW_CONTRIBUTIONS.read(spark, data_dir)
    return merges.merge_events(filings_df, sandbox_dir).tables[merges.REPORT]


def append_quality_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the fact table's null checks to the quality log and return every check's history."""
    run, _ = _create_sandbox_run(spark, data_dir, QUALITY_LOG)
    contributions_df = CONTRIBUTIONS.read(spark, data_dir)
    silver.check_fact_nulls(
        replace(run, started_at=SANDBOX_LOG_TIME), contributions_df, SANDBOX_LOG_TIME
    )
    return checks.summarize_check_history(quality_log.read(spark, run.log))

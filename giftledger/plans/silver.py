"""Build the silver star schema from bronze, clean its contributors, and validate it."""

from contextlib import ExitStack
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from giftledger.operators import checks, donors, modelling
from giftledger.operators.checks import Check, CheckResult
from giftledger.plans.run import JobResult, JobRun, run_concurrently
from giftledger.schemas import RECEIVED_DATE, RECIPIENT_ID, TRANSFORMED_AT
from giftledger.sources import tables
from giftledger.sources.catalog import (
    CONTRIBUTIONS,
    CONTRIBUTORS,
    DIMENSIONS,
    ELECTORAL_EVENTS,
    RAW_CONTRIBUTIONS,
    RECIPIENTS,
    STAR_TABLES,
    Table,
)
from giftledger.sources.named import TableLocation
from giftledger.star import Star

# Fact columns that are null when the source value cannot be parsed.
PARSED_FACT_COLUMNS = (RECIPIENT_ID, RECEIVED_DATE, "monetary_amount")


def _primary_key_checks(star: Star) -> list[Check]:
    tables_by_name = star.tables()
    return [
        check
        for table in STAR_TABLES
        for check in checks.check_primary_key(
            table.name, tables_by_name[table.name], table.key
        )
    ]


def transform_silver(
    run: JobRun, bronze: TableLocation, silver: TableLocation
) -> JobResult:
    """Rebuild the four star schema tables from the bronze table.

    Each table reads only the bronze columns it needs, and only the fact table incurs the cost of
    deduplicating filings. Recipients, events and the filing count share a single scan. All four
    tables are staged and validated before any existing table is replaced.
    """
    spark = run.spark
    raw_df = RAW_CONTRIBUTIONS.read(spark, bronze)
    dedup_observation = Observation()

    def build_fact(filings: DataFrame) -> DataFrame:
        contributions_df = modelling.build_contribution_fact(filings)
        observed_df = contributions_df.observe(
            dedup_observation, expr("coalesce(sum(copies - 1), 0) AS duplicates")
        )
        return run.stamp(observed_df.drop("copies"), TRANSFORMED_AT)

    builders = {
        CONTRIBUTIONS: build_fact,
        CONTRIBUTORS: modelling.contributor_dimension,
        RECIPIENTS: modelling.recipient_dimension,
        ELECTORAL_EVENTS: modelling.event_dimension,
    }
    with ExitStack() as staging_stack:
        staging_paths = {
            table: staging_stack.enter_context(
                tables.replacing(spark, table.path(silver))
            )
            for table in STAR_TABLES
        }

        with modelling.shared_spellings(raw_df) as dimension_values:
            inputs = {
                RECIPIENTS: dimension_values.recipients,
                ELECTORAL_EVENTS: dimension_values.events,
            }

            def stage_table(table: Table) -> DataFrame:
                tables.write_files(
                    builders[table](inputs.get(table, raw_df)), staging_paths[table]
                )
                return tables.read_table(spark, staging_paths[table], table.schema)

            staged_tables = run_concurrently(spark, stage_table, STAR_TABLES)
            raw_count = dimension_values.events.agg(F.sum("filings")).first()[0] or 0
        star = Star({table.name: df for table, df in staged_tables.items()})
        check_results = checks.evaluate(_primary_key_checks(star))
        row_counts = {
            result.target: result.observed
            for result in check_results
            if result.name == "has_rows"
        }
        row_counts |= {
            "raw_rows": raw_count,
            "duplicates": dedup_observation.get["duplicates"],
        }
        check_results.append(_reconcile_row_counts(row_counts))
        run.record("transformation", check_results)
    for table, df in staged_tables.items():
        table.register(df, silver)
    return JobResult(Star.read(spark, silver).tables(), check_results, row_counts)


def _reconcile_row_counts(row_counts: dict[str, int]) -> CheckResult:
    fact_count, raw_count, duplicate_count = (
        row_counts[k] for k in ("contributions", "raw_rows", "duplicates")
    )
    detail = (
        f"{fact_count} gifts from {raw_count} rows with {duplicate_count} duplicates"
    )
    return CheckResult(
        "rows_accounted_for",
        fact_count == raw_count - duplicate_count,
        fact_count,
        detail,
    )


def _evaluate_cleaning_checks(before: Row, after: Row) -> list[CheckResult]:
    """Check names, postal codes and the row count using donor metrics before and after cleaning."""
    name_detail = (
        f"{before.distinct_names} distinct names became {after.distinct_names}; "
        f"{after.with_name_parts} were rebuilt from their parts"
    )
    spaced_code_count = after.spaced_postal_codes
    row_count = after.total_rows
    postal_code_detail = f"{before.spaced_postal_codes} had white space, and {spaced_code_count} still do"
    return [
        CheckResult(
            "names_tidied", after.untidy_names == 0, after.untidy_names, name_detail
        ),
        CheckResult(
            "postal_codes_tidied",
            spaced_code_count == 0,
            spaced_code_count,
            postal_code_detail,
        ),
        CheckResult(
            "rows_kept",
            row_count == before.total_rows,
            row_count,
            f"{row_count} of {before.total_rows}",
        ),
    ]


def clean_contributors(
    run: JobRun, silver: TableLocation, fold_accents: bool = False
) -> JobResult:
    """Normalize the names and postal codes in the stored contributors table.

    The cleaned table is validated before it replaces the existing one. A change in row count
    always fails the job, even when ``run.fail_on_checks`` is false.
    """
    path = CONTRIBUTORS.path(silver)
    existing_df = CONTRIBUTORS.read_whole(run.spark, silver)
    with tables.staged_table(
        donors.clean_contributors(existing_df, fold_accents), path
    ) as staged_df:
        metric_dfs = {
            "before": donors.donor_metrics(existing_df),
            "after": donors.donor_metrics(staged_df),
            "variants": donors.find_name_variants(existing_df).agg(
                count("*").alias("names")
            ),
        }
        metric_rows = run_concurrently(
            run.spark, lambda name: metric_dfs[name].first(), metric_dfs
        )
        check_results = _evaluate_cleaning_checks(
            metric_rows["before"], metric_rows["after"]
        )
        is_strict = (
            run.fail_on_checks
            or metric_rows["before"].total_rows != metric_rows["after"].total_rows
        )
        replace(run, fail_on_checks=is_strict).record("donor_cleaning", check_results)
    CONTRIBUTORS.register(staged_df, silver)

    metrics = {
        "before": metric_rows["before"].asDict(),
        "after": metric_rows["after"].asDict(),
        "names_with_several_spellings": metric_rows["variants"].names,
    }
    return JobResult(
        {CONTRIBUTORS.name: CONTRIBUTORS.read(run.spark, silver)},
        check_results,
        metrics,
    )


def validate_star(run: JobRun, star: Star) -> JobResult:
    """Run and log checks on row counts, primary keys and the fact table's three foreign keys."""
    tables_by_name = star.tables()
    foreign_key_checks = [
        checks.check_foreign_key(
            star.contributions, tables_by_name[table.name], table.key
        )
        for table in DIMENSIONS
    ]
    check_results = checks.evaluate(_primary_key_checks(star) + foreign_key_checks)
    run.record("validation", check_results)
    return JobResult(outcomes=check_results)


def check_fact_nulls(
    run: JobRun, contributions_df: DataFrame, checked_at: datetime | None = None
) -> JobResult:
    """Run and log null checks on the fact table's recipient ID, received date and monetary amount."""
    check_results = checks.evaluate(
        [
            checks.check_not_null(name, contributions_df, name)
            for name in PARSED_FACT_COLUMNS
        ]
    )
    run.record("fact_nulls", check_results, checked_at)
    return JobResult(outcomes=check_results)

"""Build the five gold aggregates, either in full or incrementally by fiscal year."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from giftledger.operators import aggregates, checks
from giftledger.operators.checks import Check
from giftledger.operators.relational import computed_once
from giftledger.plans.run import JobResult, JobRun, run_concurrently
from giftledger.schemas import PARTY, YEAR
from giftledger.sources import tables
from giftledger.sources.catalog import (
    BY_CONTRIBUTOR_TYPE,
    BY_DISTRICT,
    BY_PARTY,
    BY_YEAR,
    TOP_CONTRIBUTORS,
    YearlyTable,
)
from giftledger.sources.named import TableLocation
from giftledger.star import Star, get_distinct_years

AGGREGATES = {
    BY_PARTY: aggregates.by_party,
    BY_DISTRICT: aggregates.by_district,
    BY_CONTRIBUTOR_TYPE: aggregates.by_contributor_type,
    # An approximate median depends on task completion order, so a retry could write a different value.
    BY_YEAR: partial(aggregates.by_year, exact_median=True),
    TOP_CONTRIBUTORS: aggregates.top_contributors,
}


def gold_checks(gold_tables: Mapping[str, DataFrame]) -> list[Check]:
    """Build the data quality checks for the five aggregates, passed in by table name."""
    by_party_df, by_year_df, top_donors_df = (
        gold_tables[table.name] for table in (BY_PARTY, BY_YEAR, TOP_CONTRIBUTORS)
    )
    return [
        *(
            checks.check_not_empty(
                f"Row count > 0: {name.removeprefix('contributions_')}", df
            )
            for name, df in gold_tables.items()
        ),
        checks.check_not_null(
            "No NULL political_party in by_party", by_party_df, PARTY
        ),
        checks.check_not_null("No NULL fiscal_year in by_year", by_year_df, YEAR),
        checks.check_totals_match(
            "Amount consistency: by_party totals match by_year", by_party_df, by_year_df
        ),
        checks.check_unique(
            "No duplicate rank_in_year per fiscal_year",
            top_donors_df,
            [YEAR, "rank_in_year"],
        ),
    ]


def _write_tables(
    run: JobRun,
    star: Star,
    gold: TableLocation,
    write_fn: Callable[[YearlyTable, DataFrame, TableLocation], DataFrame],
) -> dict[str, DataFrame]:
    # Cache the ranking: the top donors plan uses it three times, and Spark won't reuse a shuffle above a cache.
    with star.shared() as shared_star, computed_once(
        aggregates.rank_top_donors(shared_star)
    ):

        def write_aggregate(table: YearlyTable) -> DataFrame:
            return write_fn(table, run.stamp(AGGREGATES[table](shared_star)), gold)

        gold_tables = run_concurrently(run.spark, write_aggregate, AGGREGATES)
    return {table.name: df for table, df in gold_tables.items()}


def _run_gold_checks(
    run: JobRun, gold_tables: Mapping[str, DataFrame], **metrics: object
) -> JobResult:
    check_results = checks.evaluate(gold_checks(gold_tables))
    run.record("aggregation", check_results)
    return JobResult(gold_tables, check_results, metrics)


def write_aggregates(
    run: JobRun, star: Star, gold: TableLocation
) -> dict[str, DataFrame]:
    """Overwrite the five aggregates in ``gold`` and return the stored tables by name."""
    return _write_tables(run, star, gold, YearlyTable.replace)


def aggregate_gold(run: JobRun, star: Star, gold: TableLocation) -> JobResult:
    """Overwrite the five aggregates in ``gold``, then run and log checks on the stored tables."""
    return _run_gold_checks(run, write_aggregates(run, star, gold))


def refresh_gold(
    run: JobRun, star: Star, batch_df: DataFrame, gold: TableLocation
) -> JobResult:
    """Refresh the aggregates after the contributions in ``batch_df`` were added to ``star``.

    Distinct counts, medians and ranks are not additive, so each fiscal year in the batch is
    recomputed and its partition overwritten. Other partitions are untouched, and rerunning a
    refresh gives the same aggregate values. If a dimension row has changed, such as a candidate's
    party, include that row's earlier contributions in ``batch_df``. If any table is missing, all
    five are built in full.
    """
    if not all(
        tables.resolve_table_path(run.spark, table.path(gold)) for table in AGGREGATES
    ):
        return aggregate_gold(run, star, gold)
    affected_years = get_distinct_years(star.with_gifts(batch_df).gifts(YEAR))
    gold_tables = _write_tables(
        run, star.for_years(affected_years), gold, YearlyTable.replace_years
    )
    return _run_gold_checks(run, gold_tables, refreshed_years=affected_years)

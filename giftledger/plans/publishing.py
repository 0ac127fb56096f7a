"""Publish dashboard datasets and PII-masked donor tables for downstream consumers."""

from collections.abc import Callable, Collection, Iterable, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from giftledger.operators import aggregates, limits, masking, reports
from giftledger.operators.relational import computed_once
from giftledger.plans.run import JobResult, run_concurrently
from giftledger.rules import FederalRules
from giftledger.sources import files, tables
from giftledger.sources.catalog import (
    CONTRIBUTORS,
    DASHBOARD_MANIFEST,
    GOLD_TABLES,
    STAR_TABLES,
    TOP_CONTRIBUTORS,
    table_path,
)
from giftledger.sources.summaries import create_summary_df
from giftledger.sources.warehouse import Warehouse
from giftledger.star import Star


def dashboard_datasets(
    rules: FederalRules = FederalRules(),
    comparison_years: Sequence[int] = reports.CURRENT_YEARS,
) -> dict[str, Callable[[Star], DataFrame]]:
    """Return the dashboard dataset builders by name, ordered so that the slowest start first."""
    return {
        "top_contributors": aggregates.top_contributors,
        "report_multi_party_donors": reports.multi_party_donors,
        "contributions_by_year": partial(aggregates.by_year, exact_median=True),
        "report_party_avg_vs_count": partial(
            reports.party_avg_vs_count, exact_median=True
        ),
        "contributions_by_party": aggregates.by_party,
        "contributions_by_contributor_type": aggregates.by_contributor_type,
        "report_top_donor_provinces": reports.top_donor_provinces,
        "report_province_by_party": reports.province_by_party,
        "report_top_provinces": reports.top_provinces,
        "report_party_province_matrix": reports.party_province_matrix,
        "report_donor_scatter": reports.donor_scatter,
        "over_limit_contributors": partial(limits.over_limit_contributors, rules=rules),
        "over_limit_summary": partial(limits.over_limit_summary, rules=rules),
        "high_total_across_parties": partial(
            limits.high_total_across_parties, rules=rules
        ),
        "large_single_contributions": partial(
            limits.large_single_contributions, rules=rules
        ),
        "missing_data_large_donors": partial(
            limits.missing_data_large_donors, rules=rules
        ),
        "frequent_small_donations": partial(
            limits.frequent_small_donations, rules=rules
        ),
        "report_district_anomalies": partial(limits.district_anomalies, rules=rules),
        "report_anomaly_distribution": partial(
            reports.anomaly_distribution, rules=rules
        ),
        "report_overview_counters": reports.overview_counters,
        "report_top_districts": reports.top_districts,
        "report_party_share": reports.party_share,
        "report_party_year_comparison": partial(
            reports.party_year_comparison, years=comparison_years
        ),
        "report_party_monetary_split": reports.party_monetary_split,
        "report_gift_size_distribution": reports.gift_size_distribution,
        "report_donor_frequency": reports.donor_frequency,
        "report_repeat_donors": reports.repeat_donors,
    }


def _shared_intermediates(star: Star, rules: FederalRules) -> list[DataFrame]:
    """Return the small intermediate DataFrames that the dashboard datasets reuse.

    None depends on another, because each level of nested caching doubles the size of the query
    plan string that Spark retains.
    """
    return [
        star.tally,
        aggregates.rank_top_donors(star),
        reports.province_by_party(star),
        limits.district_anomalies(star, rules),
        limits.gifts_above_limit(star, rules),
    ]


def publish_dashboard(
    star: Star,
    output_dir: str,
    years: Iterable[int] | None = None,
    rules: FederalRules = FederalRules(),
    comparison_years: Sequence[int] = reports.CURRENT_YEARS,
) -> JobResult:
    """Overwrite every dataset in ``output_dir`` using contributions from ``years`` (default: all).

    The fact table is aggregated once into a rollup partitioned by donor, which feeds most
    datasets. Medians and contribution size distributions share a frequency table of amounts, and
    other common intermediates are also computed once. A manifest of row counts per dataset is
    written last.
    """
    spark = star.contributions.sparkSession
    builders = dashboard_datasets(rules, comparison_years)
    with star.for_years(years).shared(
        with_donors=True
    ) as shared_star, ExitStack() as cache_stack:
        dashboard_star = shared_star.tallied()
        for intermediate_df in _shared_intermediates(dashboard_star, rules):
            cache_stack.enter_context(computed_once(intermediate_df))

        def publish_dataset(name: str) -> tuple[DataFrame, int]:
            observation = Observation()
            df = builders[name](dashboard_star).observe(
                observation, F.count("*").alias("rows")
            )
            stored_df = tables.replace_table(df, table_path(output_dir, name))
            return stored_df, observation.get["rows"]

        results = run_concurrently(spark, publish_dataset, builders)
    row_counts = {name: count for name, (_, count) in results.items()}
    manifest_df = create_summary_df(
        spark, row_counts.items(), DASHBOARD_MANIFEST.schema
    )
    output_tables = {name: df for name, (df, _) in results.items()}
    output_tables[DASHBOARD_MANIFEST.name] = DASHBOARD_MANIFEST.replace(
        manifest_df, output_dir
    )
    return JobResult(output_tables, metrics=row_counts)


def donor_tables(
    star: Star, privileged: bool, pii_columns: Collection[str] = masking.PII_COLUMNS
) -> dict[str, DataFrame]:
    """Return the donor and top-donor tables, with PII masked unless ``privileged``."""
    unmasked_tables = {
        CONTRIBUTORS.name: star.contributors,
        TOP_CONTRIBUTORS.name: aggregates.top_contributors(star),
    }
    if privileged:
        return unmasked_tables
    return {
        name: masking.mask_columns(df, pii_columns)
        for name, df in unmasked_tables.items()
    }


def publish_donors(
    star: Star,
    output_dir: str,
    privileged: bool = False,
    pii_columns: Collection[str] = masking.PII_COLUMNS,
) -> JobResult:
    """Overwrite the donor and top-donor tables in ``output_dir``, which serves one access level.

    Masking is applied just before the write and does not modify the star schema. A directory for
    unprivileged users therefore never contains unmasked PII, even during a rebuild.

    Raises:
        PermissionError: If a column to be masked was ever published unmasked to ``output_dir``.
            Previous table versions would still expose it, so masked output needs a new directory.
    """
    spark = star.contributors.sparkSession
    masked_columns = set(() if privileged else pii_columns)
    marker_dir = f"{output_dir}/_published_in_clear"
    if exposed_columns := masked_columns.intersection(
        files.list_names(spark, marker_dir)
    ):
        raise PermissionError(
            f"{output_dir} holds unmasked versions of {sorted(exposed_columns)}"
        )
    for column in set(CONTRIBUTORS.columns) - masked_columns:
        files.touch(spark, f"{marker_dir}/{column}")
    output_tables = donor_tables(star, privileged, pii_columns)

    def publish_table(name: str) -> DataFrame:
        return tables.replace_table(output_tables[name], table_path(output_dir, name))

    return JobResult(run_concurrently(spark, publish_table, output_tables))


def register_views(
    spark: SparkSession,
    warehouse: Warehouse,
    privileged: bool = False,
    pii_columns: Collection[str] = masking.PII_COLUMNS,
) -> list[str]:
    """Register the stored silver and gold tables as temp views, masked unless ``privileged``.

    Call this again after a rebuild. Masking only applies to queries on the session's views; it
    does not restrict access to the underlying files. Returns the view names.
    """
    masked_columns = () if privileged else pii_columns
    view_names = []
    for layer_dir, layer_tables in (
        (warehouse.silver, STAR_TABLES),
        (warehouse.gold, GOLD_TABLES),
    ):
        for table in layer_tables:
            if tables.resolve_table_path(spark, table.path(layer_dir)):
                masking.mask_columns(
                    table.read(spark, layer_dir), masked_columns
                ).createOrReplaceTempView(table.name)
                view_names.append(table.name)
    return view_names

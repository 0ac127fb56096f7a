"""The five gold aggregates. Unknown parties, years and types are grouped rather than dropped."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    expr,
    isnotnull,
    percentile_approx,
    size,
    when,
)

from giftledger.functions import measures as m
from giftledger.functions.money import money_sum, percentage
from giftledger.operators.relational import (
    enrich_top_k,
    null_safe_join,
    top_k_per_group,
)
from giftledger.schemas import DISTRICT, DONOR_KEY, MONEY, PARTY, RECIPIENT_ID, YEAR
from giftledger.star import Star

TOP_DONORS = 100

# Approximate quantiles have a relative rank error of at most 1 / accuracy. Sketches grow with it.
QUANTILE_ACCURACY = 4_000

_DONOR_DETAIL_COLUMNS = ("contributor_name", "contributor_type", "contributor_province")


def share_of_year() -> Column:
    """Return each row's percentage of its year's ``total_amount``; null if the year is unknown."""
    year_total = F.sum("total_amount").over(Window.partitionBy(YEAR))
    return when(isnotnull(YEAR), percentage(col("total_amount"), year_total))


def _exact_medians(amounts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's exact median by locating its $1,000 bucket, then searching within it.

    Only aggregated counts are sorted: a group's buckets, then up to 100,000 amounts in one bucket.
    """
    buckets = (
        amounts.filter("monetary_amount IS NOT NULL")
        .groupBy(*keys, "monetary_amount")
        .agg(m.contribution_count("count"))
        .groupBy(*keys, expr("floor(monetary_amount / 1000) AS band"))
        .agg(
            expr("sum(count) AS size"),
            expr("collect_list(struct(monetary_amount, count)) AS amounts"),
        )
    )
    group_window = Window.partitionBy(*keys)
    preceding_count = F.sum("size").over(group_window.orderBy("band")) - col("size")
    return (
        buckets.withColumn(
            "wanted", F.sum("size").over(group_window) / 2 - preceding_count
        )
        .filter("wanted > 0 AND wanted <= size")
        .selectExpr(*keys, "wanted", "inline(amounts)")
        .withColumn(
            "position", F.sum("count").over(group_window.orderBy("monetary_amount"))
        )
        .filter("position >= wanted")
        .groupBy(*keys)
        .agg(F.min("monetary_amount").cast(MONEY).alias("median_contribution"))
    )


def _approx_median() -> Column:
    estimate = percentile_approx("monetary_amount", 0.5, QUANTILE_ACCURACY)
    return estimate.cast(MONEY).alias("median_contribution")


def with_median(
    totals: DataFrame, star: Star, keys: Sequence[str], exact: bool
) -> DataFrame:
    """Add the median monetary amount (approximate, or exact lower) to ``totals`` by ``keys``.

    The median is aggregated separately because combining it with a distinct count would make Spark
    build and shuffle a sketch for every donor.
    """
    if exact:
        medians = _exact_medians(star.amounts(*keys), keys)
    else:
        medians = star.gifts(*keys).groupBy(*keys).agg(_approx_median())
    return null_safe_join(totals, medians, keys, "left")


def by_party(star: Star) -> DataFrame:
    """Aggregate amounts, contribution counts and distinct donors by party and fiscal year."""
    return (
        star.giving(PARTY, YEAR)
        .groupBy(PARTY, YEAR)
        .agg(
            m.total_monetary(),
            m.total_non_monetary(),
            m.total_amount(),
            m.contribution_count(),
            m.unique_contributors(),
            m.avg_contribution(),
        )
    )


def by_district(star: Star) -> DataFrame:
    """Aggregate amounts and contribution and donor counts by district, fiscal year and party."""
    return (
        star.giving(DISTRICT, YEAR, PARTY)
        .groupBy(DISTRICT, YEAR, PARTY)
        .agg(
            m.total_monetary(),
            m.total_amount(),
            m.contribution_count(),
            m.unique_contributors(),
        )
    )


def by_contributor_type(star: Star) -> DataFrame:
    """Aggregate totals by fiscal year and donor type, with each type's share of the year."""
    donor_years = (
        star.giving(YEAR)
        .groupBy(DONOR_KEY, YEAR)
        .agg(m.total_monetary(), m.total_amount(), m.contribution_count())
    )
    return (
        star.with_donor(donor_years, "contributor_type")
        .groupBy(YEAR, "contributor_type")
        .agg(
            money_sum("total_monetary").alias("total_monetary"),
            m.total_amount(),
            F.sum("contribution_count").alias("contribution_count"),
            count("*").alias("unique_contributors"),
        )
        .withColumn("pct_of_total_amount", share_of_year())
    )


def by_year(star: Star, exact_median: bool = False) -> DataFrame:
    """Aggregate totals, distinct donors and recipients, and mean/median amounts by fiscal year."""
    grouped_by_year = star.giving(YEAR).groupBy(YEAR)
    totals = grouped_by_year.agg(
        m.total_monetary(),
        m.total_non_monetary(),
        m.total_amount(),
        m.contribution_count(),
        m.unique_contributors(),
        m.avg_contribution(),
    )
    # A second distinct count would triple the rows before partial aggregation. Recipients have low
    # cardinality, so collect them into a set alongside the median sketch instead.
    recipient_count = (
        size(collect_set(RECIPIENT_ID)).cast("bigint").alias("unique_recipients")
    )
    if exact_median:
        extra_metrics = with_median(
            grouped_by_year.agg(recipient_count), star, [YEAR], exact=True
        )
    else:
        extra_metrics = (
            star.gifts(YEAR).groupBy(YEAR).agg(recipient_count, _approx_median())
        )
    return null_safe_join(totals, extra_metrics, [YEAR]).select(
        YEAR,
        "total_monetary",
        "total_non_monetary",
        "total_amount",
        "contribution_count",
        "unique_contributors",
        "unique_recipients",
        "avg_contribution",
        "median_contribution",
    )


def _donor_year_columns() -> list[Column | str]:
    return [
        DONOR_KEY,
        *_DONOR_DETAIL_COLUMNS,
        YEAR,
        "total_monetary",
        "total_amount",
        "contribution_count",
        array_join("parties", ", ").alias("parties_contributed_to"),
    ]


def contributor_year_totals(star: Star) -> DataFrame:
    """Return contribution totals and recipient parties for each donor and fiscal year."""
    totals = (
        star.giving(YEAR, PARTY)
        .groupBy(DONOR_KEY, YEAR)
        .agg(
            m.total_monetary(),
            m.total_amount(),
            m.contribution_count(),
            m.distinct_parties(),
        )
    )
    return star.with_donor(totals, *_DONOR_DETAIL_COLUMNS).select(
        *_donor_year_columns()
    )


def rank_top_donors(star: Star, n: int = TOP_DONORS) -> DataFrame:
    """Return the key, total and rank of each year's top ``n`` donors. Smaller keys win ties."""
    totals = star.giving(YEAR).groupBy(DONOR_KEY, YEAR).agg(m.total_amount())
    return top_k_per_group(
        totals, [YEAR], [desc("total_amount"), DONOR_KEY], n, "rank_in_year"
    )


def top_donor_details(star: Star, n: int = TOP_DONORS) -> DataFrame:
    """Enrich :func:`rank_top_donors` with names, contribution counts and a ``parties`` array.

    Ranking uses only one total per donor-year. The remaining columns are fetched just for the top
    donors, which are broadcast because there are at most ``n`` per year.
    """
    ranked = rank_top_donors(star, n)
    top_donor_keys = broadcast(ranked.select(DONOR_KEY, YEAR))
    details = (
        null_safe_join(
            star.giving(YEAR, PARTY), top_donor_keys, [DONOR_KEY, YEAR], "left_semi"
        )
        .groupBy(DONOR_KEY, YEAR)
        .agg(m.total_monetary(), m.contribution_count(), m.distinct_parties())
    )
    enriched = enrich_top_k(
        ranked, star.contributors, DONOR_KEY, *_DONOR_DETAIL_COLUMNS
    )
    return null_safe_join(enriched, details, [DONOR_KEY, YEAR], "left")


def top_contributors(star: Star, n: int = TOP_DONORS) -> DataFrame:
    """Return the top ``n`` donors per fiscal year, with the parties they contributed to."""
    return top_donor_details(star, n).select(*_donor_year_columns(), "rank_in_year")


def in_report_order(aggregate: DataFrame) -> DataFrame:
    """Sort any of the five aggregates by year, then descending total, for display or export."""
    tie_break = ["rank_in_year"] if "rank_in_year" in aggregate.columns else []
    return aggregate.orderBy(YEAR, desc("total_amount"), *tie_break)

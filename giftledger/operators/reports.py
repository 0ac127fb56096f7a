"""Dashboard datasets. Pass ``star.for_years(...)`` to apply the dashboard's year filter."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    desc,
    format_string,
    isnotnull,
    size,
    when,
)

from giftledger.functions import measures as m
from giftledger.functions.addresses import PROVINCE_CODES
from giftledger.functions.money import bucket_start, money_sum, percentage
from giftledger.operators import aggregates, limits
from giftledger.operators.relational import enrich_top_k, top_k
from giftledger.rules import FederalRules
from giftledger.schemas import DISTRICT, DONOR_KEY, PARTY, YEAR
from giftledger.star import Star

# Fiscal years the dashboard shows by default.
CURRENT_YEARS = (2025, 2026)

BUCKET_WIDTH = 200

# Display labels for null values.
NULL_LABELS = {DISTRICT: "National / No District", "contributor_province": "Unknown"}

# Minimum number of gifts per year for each donor frequency bucket.
FREQUENCY_BUCKETS = {"Single": 1, "Occasional": 2, "Regular": 6, "Frequent": 13}


def with_null_labels(
    df: DataFrame, labels: Mapping[str, str] = NULL_LABELS
) -> DataFrame:
    """Fill nulls with display labels, skipping columns that are not in ``df``."""
    return df.fillna(
        {name: label for name, label in labels.items() if name in df.columns}
    )


def _with_province_label(df: DataFrame) -> DataFrame:
    return with_null_labels(df).withColumnRenamed("contributor_province", "province")


def _total_where(condition: str, name: str) -> Column:
    return money_sum(f"if({condition}, total_amount, NULL)").alias(name)


def overview_counters(star: Star) -> DataFrame:
    """Return one row of summary metrics. Each donor is counted once across all years."""
    return star.giving().agg(
        m.total_amount(),
        m.contribution_count(),
        m.unique_contributors(),
        m.avg_contribution(),
    )


def top_districts(star: Star, n: int = 20) -> DataFrame:
    """Return the top ``n`` districts by total amount, across all parties and selected years."""
    totals = (
        star.giving(DISTRICT)
        .filter(isnotnull(DISTRICT))
        .groupBy(DISTRICT)
        .agg(m.total_amount(), m.contribution_count())
    )
    return top_k(totals, [desc("total_amount"), DISTRICT], n, "district_rank")


def district_totals(star: Star) -> DataFrame:
    """Return totals per fiscal year and district. Null districts get a display label."""
    return (
        with_null_labels(star.giving(YEAR, DISTRICT))
        .groupBy(YEAR, DISTRICT)
        .agg(m.total_amount(), m.contribution_count(), m.unique_contributors())
    )


def party_share(star: Star) -> DataFrame:
    """Return each party's percentage of the total amount per fiscal year."""
    totals = star.giving(YEAR, PARTY).groupBy(YEAR, PARTY).agg(m.total_amount())
    return totals.withColumn("share_pct", aggregates.share_of_year())


def party_year_comparison(
    star: Star, years: Sequence[int] = CURRENT_YEARS
) -> DataFrame:
    """Pivot party totals to one column for each of ``years``, overriding the star's year filter."""
    columns = (_total_where(f"{YEAR} = {year:d}", f"total_{year}") for year in years)
    return star.for_years(years).giving(YEAR, PARTY).groupBy(PARTY).agg(*columns)


def party_monetary_split(star: Star) -> DataFrame:
    """Return monetary and non-monetary totals per fiscal year and party."""
    return (
        star.giving(YEAR, PARTY)
        .groupBy(YEAR, PARTY)
        .agg(
            m.total_monetary("monetary"),
            m.total_non_monetary("non_monetary"),
            m.total_amount(),
        )
        .withColumn(
            "non_monetary_pct", percentage(col("non_monetary"), col("total_amount"))
        )
    )


def party_avg_vs_count(star: Star, exact_median: bool = False) -> DataFrame:
    """Return the mean and median gift, total amount and donor count per year and party."""
    totals = (
        star.giving(YEAR, PARTY)
        .groupBy(YEAR, PARTY)
        .agg(m.total_amount(), m.unique_contributors(), m.avg_contribution())
    )
    return aggregates.with_median(totals, star, [YEAR, PARTY], exact_median)


def anomaly_distribution(
    star: Star, rules: FederalRules = FederalRules(), width: int = BUCKET_WIDTH
) -> DataFrame:
    """Count district groups and anomalies per year, bucketed by average amount per donor."""
    return (
        limits.district_anomalies(star, rules)
        .groupBy(
            YEAR, bucket_start(col("avg_per_contributor"), width).alias("avg_bucket")
        )
        .agg(
            count("*").alias("district_count"),
            count_if(col("anomaly_flag") != limits.NORMAL).alias("anomaly_count"),
        )
    )


def gift_size_distribution(star: Star, width: int = BUCKET_WIDTH) -> DataFrame:
    """Return the gift count and total per fiscal year and amount bucket."""
    start = col("bucket_start")
    label = format_string("%d to under %d", start, start + width)
    return (
        star.amounts(YEAR)
        .groupBy(YEAR, bucket_start(col("total_amount"), width).alias("bucket_start"))
        .agg(
            m.contribution_count(),
            money_sum("total_amount * gift_count").alias("total_amount"),
        )
        .select(
            YEAR,
            start,
            label.alias("amount_range"),
            "contribution_count",
            "total_amount",
        )
    )


def top_donor_provinces(star: Star, n: int = aggregates.TOP_DONORS) -> DataFrame:
    """Return the donor count and total amount by province for each year's top ``n`` donors."""
    ranked = aggregates.rank_top_donors(star, n)
    enriched = enrich_top_k(
        ranked, star.contributors, DONOR_KEY, "contributor_province"
    )
    return (
        _with_province_label(enriched)
        .groupBy(YEAR, "province")
        .agg(count("*").alias("donor_count"), m.total_amount())
    )


def multi_party_donors(star: Star, n: int = aggregates.TOP_DONORS) -> DataFrame:
    """Filter each year's top ``n`` donors to those who gave to two or more parties."""
    return (
        aggregates.top_donor_details(star, n)
        .select(
            DONOR_KEY,
            "contributor_name",
            YEAR,
            "rank_in_year",
            "total_amount",
            size("parties").alias("parties_count"),
            array_join("parties", ", ").alias("parties_contributed_to"),
        )
        .filter("parties_count >= 2")
    )


def province_by_party(star: Star) -> DataFrame:
    """Return the total amount and gift count per fiscal year, donor province and party."""
    per_donor = (
        star.giving(YEAR, PARTY)
        .groupBy(DONOR_KEY, YEAR, PARTY)
        .agg(m.total_amount(), m.contribution_count("gift_count"))
    )
    return (
        _with_province_label(star.with_donor(per_donor, "contributor_province"))
        .groupBy(YEAR, "province", PARTY)
        .agg(m.total_amount(), m.contribution_count())
    )


def party_province_matrix(star: Star) -> DataFrame:
    """Pivot :func:`province_by_party` to one column per province code, plus one for all others."""
    columns = [
        *(
            _total_where(f"province = '{code}'", f"total_{code.lower()}")
            for code in PROVINCE_CODES
        ),
        _total_where(f"province NOT IN {PROVINCE_CODES}", "total_unknown"),
    ]
    return province_by_party(star).groupBy(YEAR, PARTY).agg(*columns)


def top_provinces(star: Star, n: int = 10) -> DataFrame:
    """Return the top ``n`` donor provinces by total amount, across all selected years."""
    per_donor = (
        star.giving()
        .groupBy(DONOR_KEY)
        .agg(
            m.total_amount(),
            m.total_monetary("monetary_amount"),
            F.sum("monetary_count").alias("monetary_count"),
        )
    )
    totals = (
        _with_province_label(star.with_donor(per_donor, "contributor_province"))
        .groupBy("province")
        .agg(
            m.total_amount(),
            count("*").alias("unique_contributors"),
            m.avg_contribution(),
        )
    )
    return top_k(totals, [desc("total_amount"), "province"], n, "province_rank")


def _donor_year_totals(star: Star) -> DataFrame:
    return (
        star.giving(YEAR)
        .groupBy(DONOR_KEY, YEAR)
        .agg(m.contribution_count(), m.total_amount())
    )


def donor_frequency(
    star: Star, buckets: Mapping[str, int] = FREQUENCY_BUCKETS
) -> DataFrame:
    """Count donors per fiscal year and gift frequency bucket."""
    labels_desc = sorted(buckets, key=buckets.get, reverse=True)
    bucket = coalesce(
        *(
            when(col("contribution_count") >= buckets[label], label)
            for label in labels_desc
        )
    )
    return (
        _donor_year_totals(star)
        .groupBy(YEAR, bucket.alias("contribution_count_bucket"))
        .agg(count("*").alias("contributor_count"))
    )


def repeat_donors(star: Star) -> DataFrame:
    """Return counts and totals for one-time and repeat donors within each fiscal year."""
    donor_type = when(col("contribution_count") == 1, "One-Time").otherwise("Repeat")
    return (
        _donor_year_totals(star)
        .groupBy(YEAR, donor_type.alias("donor_type"))
        .agg(count("*").alias("donor_count"), m.total_amount())
    )


def donor_scatter(
    star: Star,
    n: int = 200,
    above: Decimal = Decimal(500),
    up_to: Decimal = Decimal(50_000),
    max_gifts: int = 50,
) -> DataFrame:
    """Return the top ``n`` donors by total amount within the scatter plot's axis limits."""
    total = col("total_contributed")
    in_range = (
        star.giving()
        .groupBy(DONOR_KEY)
        .agg(
            m.contribution_count("num_contributions"),
            m.total_amount("total_contributed"),
        )
        .filter(
            (total > above) & (total <= up_to) & (col("num_contributions") <= max_gifts)
        )
    )
    ranked = top_k(in_range, [total.desc(), DONOR_KEY], n, "donor_rank")
    enriched = enrich_top_k(
        ranked, star.contributors, DONOR_KEY, "contributor_name", "contributor_province"
    )
    return _with_province_label(enriched).select(
        DONOR_KEY,
        "contributor_name",
        "province",
        "num_contributions",
        total,
        "donor_rank",
    )

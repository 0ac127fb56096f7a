"""Donor retention, cross-party overlap and reporting lag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    year,
)

from giftledger.functions import measures as m
from giftledger.functions.money import as_money
from giftledger.schemas import DONOR_KEY, PARTY, RECEIVED_DATE, RECIPIENT_ID, YEAR
from giftledger.star import Star


def _filter_known_party_and_year(star: Star) -> DataFrame:
    return star.giving(PARTY, YEAR).filter(isnotnull(PARTY) & isnotnull(YEAR))


def donor_retention(star: Star) -> DataFrame:
    """Count new, retained (from the prior year), returning and lapsed donors per party and year."""
    donor_window = Window.partitionBy(DONOR_KEY, PARTY).orderBy(YEAR)
    counts = (
        _filter_known_party_and_year(star)
        .select(DONOR_KEY, PARTY, YEAR)
        .distinct()
        .withColumn("years_away", col(YEAR) - lag(YEAR).over(donor_window))
        .groupBy(PARTY, YEAR)
        .agg(
            count("*").alias("donor_count"),
            count_if(isnull("years_away")).alias("new_donors"),
            count_if(col("years_away") == 1).alias("retained_donors"),
            count_if(col("years_away") > 1).alias("returning_donors"),
        )
    )
    prior_year_window = Window.partitionBy(PARTY).orderBy(YEAR).rangeBetween(-1, -1)
    prior_year_donors = coalesce(F.sum("donor_count").over(prior_year_window), lit(0))
    return counts.withColumn(
        "lapsed_donors", prior_year_donors - col("retained_donors")
    )


def party_donor_overlap(star: Star) -> DataFrame:
    """Return the shared donor count, Jaccard similarity and shared amount per year and party pair.

    Gifts are pre-aggregated by donor, year and party, so the pairing cost per donor depends on the
    number of parties rather than gifts. Each party is also paired with itself to get its total
    donor count in the same pass.
    """
    donor_parties = (
        _filter_known_party_and_year(star)
        .groupBy(DONOR_KEY, YEAR, PARTY)
        .agg(m.total_amount())
        .groupBy(DONOR_KEY, YEAR)
        .agg(sort_array(collect_list(struct(PARTY, "total_amount"))).alias("parties"))
    )
    pairs = (
        donor_parties.select(
            YEAR, "parties", posexplode("parties").alias("position", "a")
        )
        .selectExpr(
            YEAR, "a", "explode(slice(parties, position + 1, size(parties))) AS b"
        )
        .groupBy(
            YEAR, col(f"a.{PARTY}").alias("party_a"), col(f"b.{PARTY}").alias("party_b")
        )
        .agg(
            count("*").alias("shared_donors"),
            expr("sum(a.total_amount + b.total_amount) AS shared_amount"),
        )
    )
    shared_donors = col("shared_donors")
    party_donors = F.max(when(col("party_a") == col("party_b"), shared_donors))
    donors_a = party_donors.over(Window.partitionBy(YEAR, "party_a"))
    donors_b = party_donors.over(Window.partitionBy(YEAR, "party_b"))
    return (
        pairs.withColumn(
            "overlap_ratio", shared_donors / (donors_a + donors_b - shared_donors)
        )
        .filter("party_a < party_b")
        .select(
            YEAR,
            "party_a",
            "party_b",
            shared_donors,
            "overlap_ratio",
            as_money(col("shared_amount")).alias("shared_amount"),
        )
    )


def late_reported_gifts(star: Star) -> DataFrame:
    """Aggregate gifts by fiscal year and reporting lag (fiscal year minus year received)."""
    return (
        star.gifts(YEAR)
        .groupBy(YEAR, (col(YEAR) - year(RECEIVED_DATE)).alias("years_late"))
        .agg(
            count("*").alias("contribution_count"),
            m.total_amount(),
            count_distinct(RECIPIENT_ID).alias("unique_recipients"),
        )
    )

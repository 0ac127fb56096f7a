"""Queries for the gold aggregates, donor trends and estimates."""

from pyspark.sql import DataFrame, SparkSession

from giftledger.operators import aggregates, sketches, trends
from giftledger.star import Star


def contributions_by_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate amounts, gift counts and distinct donors by party and fiscal year."""
    return aggregates.by_party(Star.read(spark, data_dir))


def contributions_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate amounts, gift counts and distinct donors by district, fiscal year and party."""
    return aggregates.by_district(Star.read(spark, data_dir))


def contributions_by_contributor_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals by fiscal year and donor type, with each type's share of the annual total."""
    return aggregates.by_contributor_type(Star.read(spark, data_dir))


def contributions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each fiscal year, including the approximate median gift amount."""
    return aggregates.by_year(Star.read(spark, data_dir))


def contributions_by_year_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each fiscal year, including the exact median gift amount."""
    return aggregates.by_year(Star.read(spark, data_dir), exact_median=True)


def contributor_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and recipient parties for each donor and fiscal year."""
    return aggregates.contributor_year_totals(Star.read(spark, data_dir))


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 donors by total amount in each fiscal year."""
    return aggregates.top_contributors(Star.read(spark, data_dir))


def donor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed donors by party and fiscal year."""
    return trends.donor_retention(Star.read(spark, data_dir))


def party_donor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the donor overlap for each pair of parties by fiscal year."""
    return trends.party_donor_overlap(Star.read(spark, data_dir))


def late_reported_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each fiscal year's gifts by reporting lag from the calendar year of receipt."""
    return trends.late_reported_gifts(Star.read(spark, data_dir))


def approx_unique_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each party's distinct donor count for every range of fiscal years."""
    return sketches.unique_donors_by_year_range(Star.read(spark, data_dir))


def approx_gift_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate gift amount percentiles by fiscal year and recipient type."""
    return sketches.gift_quantiles(Star.read(spark, data_dir))

"""Queries for the dashboard's charts and counters."""

from pyspark.sql import DataFrame, SparkSession

from giftledger.operators import limits, reports
from giftledger.star import Star


def report_overview_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics aggregated across the current fiscal years."""
    return reports.overview_counters(
        Star.read(spark, data_dir).for_years(reports.CURRENT_YEARS)
    )


def report_top_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 districts by total amount received."""
    return reports.top_districts(Star.read(spark, data_dir))


def report_district_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total amount, contribution count and donor count by district and fiscal year.

    National recipients are included.
    """
    return reports.district_totals(Star.read(spark, data_dir))


def report_party_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's percentage of the total contributed in each fiscal year."""
    return reports.party_share(Star.read(spark, data_dir))


def report_party_year_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return party totals for the current fiscal years, pivoted by year."""
    return reports.party_year_comparison(Star.read(spark, data_dir))


def report_party_monetary_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monetary and non-monetary totals by fiscal year and party."""
    return reports.party_monetary_split(Star.read(spark, data_dir))


def report_party_avg_vs_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return donor counts and mean and approximate median amounts by fiscal year and party."""
    return reports.party_avg_vs_count(Star.read(spark, data_dir))


def report_district_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly flag for each district, fiscal year and party."""
    return limits.district_anomalies(Star.read(spark, data_dir))


def report_anomaly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count district groups and anomalies, bucketed by mean amount per donor."""
    return reports.anomaly_distribution(Star.read(spark, data_dir))


def report_gift_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of contribution amounts for each fiscal year."""
    return reports.gift_size_distribution(Star.read(spark, data_dir))


def report_top_donor_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each fiscal year's top 100 donors by province."""
    return reports.top_donor_provinces(Star.read(spark, data_dir))


def report_multi_party_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fiscal year's top donors who contributed to multiple parties."""
    return reports.multi_party_donors(Star.read(spark, data_dir))


def report_province_by_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate contributions by fiscal year, donor province and party."""
    return reports.province_by_party(Star.read(spark, data_dir))


def report_top_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 donor provinces by total amount contributed."""
    return reports.top_provinces(Star.read(spark, data_dir))


def report_party_province_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return party totals pivoted by donor province."""
    return reports.party_province_matrix(Star.read(spark, data_dir))


def report_donor_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count donors by fiscal year and contribution frequency bucket."""
    return reports.donor_frequency(Star.read(spark, data_dir))


def report_repeat_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare one-time and repeat donors in each fiscal year."""
    return reports.repeat_donors(Star.read(spark, data_dir))


def report_donor_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 donors within the scatter plot's axis limits."""
    return reports.donor_scatter(Star.read(spark, data_dir))

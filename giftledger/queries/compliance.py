"""Compliance queries for the provincial contribution cap and the federal limits."""

from pyspark.sql import DataFrame, SparkSession

from giftledger.operators import caps, limits
from giftledger.sources.catalog import CONTRIBUTORS
from giftledger.star import Star


def donor_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each donor-year's monetary total and mean, and contribution and recipient counts."""
    return caps.donor_year_totals(Star.read(spark, data_dir))


def donor_identity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four name and address flags for every donor, with or without contributions."""
    return caps.identity_flags(CONTRIBUTORS.read(spark, data_dir))


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses shared by donors with different names."""
    return caps.find_shared_addresses(CONTRIBUTORS.read(spark, data_dir))


def cap_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return donor-year counts and refund totals by cap status."""
    return caps.cap_status_summary(caps.giving_flags(Star.read(spark, data_dir)))


def refund_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of donor-years over the cap and the total refund due."""
    return caps.refund_exposure(caps.giving_flags(Star.read(spark, data_dir)))


def flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each of the seven compliance flags."""
    return caps.flag_counts(Star.read(spark, data_dir))


def flag_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-priority compliance flag for each donor-year."""
    return caps.flag_priority(caps.compliance_flags(Star.read(spark, data_dir)))


def cap_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return donors who are near or over the cap in every year they contribute."""
    return caps.find_donors_consistently_near_cap(Star.read(spark, data_dir))


def refunds_by_gift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contributions that put a donor over the cap, each with its share of the refund."""
    return caps.refunds_by_gift(Star.read(spark, data_dir))


def over_limit_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return donors whose annual total to a single party exceeds the federal limit."""
    return limits.over_limit_contributors(Star.read(spark, data_dir))


def over_limit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of federal limit breaches and the maximum and total excess."""
    return limits.over_limit_summary(Star.read(spark, data_dir))


def over_limit_cross_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return donors over the combined limit for a party's associations, nominees and candidates."""
    return limits.over_limit_cross_entity(Star.read(spark, data_dir))


def large_single_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contributions that individually exceed the federal limit."""
    return limits.large_single_contributions(Star.read(spark, data_dir))


def high_total_across_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return donors with a high annual total across all parties."""
    return limits.high_total_across_parties(Star.read(spark, data_dir))


def missing_data_large_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return large donors with an incomplete address."""
    return limits.missing_data_large_donors(Star.read(spark, data_dir))


def frequent_small_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return donors who made many small contributions to one party in a fiscal year."""
    return limits.frequent_small_donations(Star.read(spark, data_dir))


def ineligible_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contributions from donors who are not individuals."""
    return limits.ineligible_contributions(Star.read(spark, data_dir))


def anomaly_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of all seven federal finding types, each with its severity."""
    return limits.anomaly_findings(Star.read(spark, data_dir))

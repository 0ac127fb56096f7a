"""Data quality queries on the star schema: text profiling, name variants and entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from giftledger.operators import donors, fuzzy, identity, profiles
from giftledger.sources.catalog import CONTRIBUTORS, RECIPIENTS, STAR_TABLES
from giftledger.sources.tables import read_table
from giftledger.star import Star

# Substrings of the most frequently garbled names. An empty tuple matches all values in a column.
RECIPIENT_SPOT_CHECKS = {
    "political_party": ("Bloc", "Parti"),
    "electoral_district": ("bec", "ivi", "te-"),
}
DONOR_SPOT_CHECKS = {"contributor_city": ("MONTR",), "contributor_province": ()}


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each stored table in the star schema."""
    tables_by_name = {
        table.name: read_table(spark, table.path(data_dir)) for table in STAR_TABLES
    }
    return profiles.table_summary(tables_by_name)


def find_matching_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked frequency counts for the values most likely to be corrupted."""
    recipient_counts = profiles.matching_values(
        RECIPIENTS.read(spark, data_dir), RECIPIENT_SPOT_CHECKS
    )
    address_counts = profiles.matching_values(
        CONTRIBUTORS.read(spark, data_dir), DONOR_SPOT_CHECKS
    )
    return profiles.with_count_rank(
        recipient_counts.unionByName(address_counts), "matched_value"
    )


def scan_encoding_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find encoding artifacts (mojibake) in the star schema's string columns, with examples."""
    return profiles.find_encoding_artifacts(Star.read(spark, data_dir).tables())


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find donor names that are stored in multiple formats."""
    return donors.find_name_variants(CONTRIBUTORS.read(spark, data_dir))


def name_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count donors per spelling for names that are stored in multiple formats."""
    return donors.name_spellings(CONTRIBUTORS.read(spark, data_dir))


def cleaning_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics on how cleaning would change the donor table."""
    return donors.cleaning_metrics(CONTRIBUTORS.read(spark, data_dir))


def fuzzy_donor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find donor pairs with the same postal code and names within a small edit distance."""
    return fuzzy.find_fuzzy_donor_pairs(CONTRIBUTORS.read(spark, data_dir))


def resolve_donor_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each donor key to its resolved identity."""
    return identity.resolve_identities(CONTRIBUTORS.read(spark, data_dir))


def resolved_cap_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resolved identities whose total across all their donor keys exceeds the cap."""
    return identity.find_identity_cap_breaches(Star.read(spark, data_dir))

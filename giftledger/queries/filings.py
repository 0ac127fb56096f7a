"""Queries that profile the bronze table and show the output of each cleaning step."""

from pyspark.sql import DataFrame, SparkSession

from giftledger.operators import cleaning, modelling, profiles, sketches
from giftledger.schemas import SOURCE_FIELDS
from giftledger.sources.catalog import RAW_CONTRIBUTIONS


def dedup_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate filings and return each with its occurrence count."""
    return cleaning.drop_exact_duplicates(RAW_CONTRIBUTIONS.read(spark, data_dir))


def repair_text_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's free-text columns with encoding errors repaired."""
    repaired_df = cleaning.repair_filing_text(RAW_CONTRIBUTIONS.read(spark, data_dir))
    return repaired_df.selectExpr(*cleaning.TEXT_FIELDS)


def standardize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw address with its standardized form."""
    return cleaning.address_changes(RAW_CONTRIBUTIONS.read(spark, data_dir))


def parse_typed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's parsed ID, dates and amounts, with a count of parse failures."""
    return cleaning.typed_fields(RAW_CONTRIBUTIONS.read(spark, data_dir))


def replace_garbled_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of labels changed by literal mojibake replacements."""
    return cleaning.letter_changes(RAW_CONTRIBUTIONS.read(spark, data_dir))


def canonicalize_party_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw party label with its canonical form."""
    return cleaning.party_label_changes(RAW_CONTRIBUTIONS.read(spark, data_dir))


def silver_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the recipient dimension from the raw filings."""
    return modelling.recipient_dimension(RAW_CONTRIBUTIONS.read(spark, data_dir))


def silver_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the contributor dimension from the raw filings."""
    return modelling.contributor_dimension(RAW_CONTRIBUTIONS.read(spark, data_dir))


def silver_electoral_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the electoral event dimension from the raw filings."""
    return modelling.event_dimension(RAW_CONTRIBUTIONS.read(spark, data_dir))


def profile_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the categorical columns."""
    return profiles.category_frequencies(RAW_CONTRIBUTIONS.read(spark, data_dir))


def profile_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank and non-blank values in each column."""
    return profiles.count_blanks(RAW_CONTRIBUTIONS.read(spark, data_dir))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates, distinct recipient IDs and distinct recipient names."""
    return profiles.count_duplicates(RAW_CONTRIBUTIONS.read(spark, data_dir))


def profile_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 distinct raw values, in sort order, for each of the two date columns."""
    return profiles.first_dates(RAW_CONTRIBUTIONS.read(spark, data_dir))


def profile_non_numeric_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw amounts that are not in plain numeric format."""
    return profiles.non_numeric_amounts(RAW_CONTRIBUTIONS.read(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count for each source column."""
    return sketches.column_cardinality(
        RAW_CONTRIBUTIONS.read(spark, data_dir), SOURCE_FIELDS
    )

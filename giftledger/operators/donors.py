"""Normalize the stored donor dimension without changing keys or merging donors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    sort_array,
    trim,
    when,
)

from giftledger.functions import addresses, names
from giftledger.functions.measures import count_distinct_with_null
from giftledger.functions.text import is_blank, is_present
from giftledger.operators.skew import with_group_totals
from giftledger.schemas import DONOR_KEY
from giftledger.sources.scratch import materialize


def clean_contributors(donors: DataFrame, fold_accents: bool = False) -> DataFrame:
    """Normalize names to uppercase ASCII, rebuild the full name, and standardize postal codes.

    Args:
        fold_accents: Whether to replace accented letters with their base letter (COTE). By default
            they are removed like any other non-ASCII character (CT).
    """
    name_cols = ("contributor_first_name", "contributor_last_name")
    initial_col = "contributor_middle_initial"
    if fold_accents:
        donors = donors.withColumns(
            {
                name: names.strip_accents(name)
                for name in ("contributor_name", initial_col, *name_cols)
            }
        )
    cleaned_cols = {
        name: when(is_blank(name), col(name)).otherwise(
            trim(names.letters_and_spaces(name))
        )
        for name in name_cols
    }
    cleaned_cols[initial_col] = when(
        is_present(initial_col), names.letters_only(initial_col)
    )
    cleaned_cols["contributor_postal_code"] = addresses.normalize_postal_code(
        "contributor_postal_code"
    )
    return donors.withColumns(cleaned_cols).withColumn(
        "contributor_name", names.full_name()
    )


def canonicalize_cities(donors: DataFrame) -> DataFrame:
    """Uppercase city names and fix corrupted spellings of Montréal."""
    return donors.withColumn(
        "contributor_city", addresses.canonicalize_city("contributor_city")
    )


def city_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two donor snapshots, returning each donor's latest city and a change flag."""
    previous_cities = before.selectExpr(DONOR_KEY, "contributor_city AS earlier_city")
    return after.join(previous_cities, DONOR_KEY).selectExpr(
        DONOR_KEY,
        "contributor_city",
        "contributor_city IS DISTINCT FROM earlier_city AS is_changed",
    )


def _count_name_spellings(donors: DataFrame) -> DataFrame:
    return (
        donors.filter(isnotnull("contributor_name"))
        .groupBy(names.full_name().alias("normalized"), "contributor_name")
        .agg(count("*").alias("donor_count"))
    )


def name_spellings(donors: DataFrame) -> DataFrame:
    """Return one row per spelling, with its donor count, for names with multiple spellings.

    Unlike :func:`find_name_variants`, this never collects all spellings of a common name in a
    single task.
    """
    spellings = materialize(_count_name_spellings(donors), "name-spellings")
    variant_counts = with_group_totals(
        spellings, ["normalized"], {"variations": count("*")}
    )
    return variant_counts.filter("variations > 1")


def find_name_variants(donors: DataFrame) -> DataFrame:
    """Return each normalized name that has multiple spellings, with an array of those spellings."""
    return (
        _count_name_spellings(donors)
        .groupBy("normalized")
        .agg(
            count("*").alias("variations"),
            sort_array(collect_list("contributor_name")).alias("examples"),
        )
        .filter("variations > 1")
    )


def _count_codes_with_whitespace(column: str) -> Column:
    return count_if(col(column).rlike(r"\s"))


def donor_metrics(donors: DataFrame) -> DataFrame:
    """Return one row of data quality metrics for donor names and postal codes."""
    return donors.agg(
        count("*").alias("total_rows"),
        count_distinct_with_null("contributor_name").alias("distinct_names"),
        count_if(names.has_name_parts()).alias("with_name_parts"),
        count_if(col("contributor_name").rlike("[^A-Z ]")).alias("untidy_names"),
        _count_codes_with_whitespace("contributor_postal_code").alias(
            "spaced_postal_codes"
        ),
    )


def cleaning_metrics(donors: DataFrame) -> DataFrame:
    """Compute one row of before/after metrics for :func:`clean_contributors` in a single scan."""
    original_cols = {
        "old_name": col("contributor_name"),
        "old_code": col("contributor_postal_code"),
    }
    comparison = clean_contributors(donors.withColumns(original_cols))
    return comparison.agg(
        count("*").alias("total_rows"),
        count_distinct_with_null("old_name").alias("names_before"),
        count_distinct_with_null("contributor_name").alias("names_after"),
        count_if(names.has_name_parts()).alias("rebuilt_count"),
        _count_codes_with_whitespace("old_code").alias("postal_spaces_before"),
        _count_codes_with_whitespace("contributor_postal_code").alias(
            "postal_spaces_after"
        ),
    ).selectExpr(
        "total_rows",
        "names_before",
        "names_after",
        "names_before - names_after AS names_resolved",
        "rebuilt_count",
        "total_rows - rebuilt_count AS fallback_count",
        "postal_spaces_before",
        "postal_spaces_after",
    )

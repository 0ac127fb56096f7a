"""Data profiling for tables before cleaning. Values are compared without normalization."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    sort_array,
    trunc,
    when,
)

from giftledger.functions.encoding import ARTIFACT_MARKERS, MOJIBAKE_SEQUENCES
from giftledger.functions.measures import count_distinct_with_null, total_amount
from giftledger.functions.text import contains_any, quoted
from giftledger.operators.cleaning import AMOUNT_FIELDS, source_columns
from giftledger.operators.relational import (
    null_safe_join,
    string_columns,
    top_k_per_group,
    union_all,
)
from giftledger.operators.skew import with_running_total
from giftledger.schemas import RECEIVED_DATE, RECIPIENT_ID

# Filing fields that are expected to have low cardinality.
CATEGORY_FIELDS = (
    "political_entity",
    "electoral_event",
    "contributor_type",
    "contributor_province",
    "political_party_of_recipient",
    "contribution_given_through",
    "financial_report_part",
)
DATE_FIELDS = ("fiscal_election_date", RECEIVED_DATE)

# Matches digits with an optional minus sign, decimal part and surrounding whitespace.
PLAIN_NUMBER_PATTERN = r"\A\s*-?\d+(\.\d*)?\s*\z"


def value_counts(
    df: DataFrame, columns: Sequence[str], condition: Column | None = None
) -> DataFrame:
    """Count the values of ``columns`` in one scan, returning column_name, raw_value and row_count.

    Null is counted as a value. An optional ``condition`` on ``raw_value`` filters the values.
    """
    unpivoted = df.unpivot(
        [], [quoted(name) for name in columns], "column_name", "raw_value"
    )
    if condition is not None:
        unpivoted = unpivoted.filter(condition)
    return unpivoted.groupBy("column_name", "raw_value").agg(
        count("*").alias("row_count")
    )


def category_frequencies(
    raw: DataFrame, columns: Sequence[str] = CATEGORY_FIELDS
) -> DataFrame:
    """Return the value counts and cardinality of each of ``columns``."""
    counts = value_counts(raw, columns)
    # One row per column. Referencing row_count lets both join sides reuse one shuffle and scan.
    cardinalities = counts.groupBy("column_name").agg(
        expr("count_if(row_count > 0) AS distinct_values")
    )
    return null_safe_join(counts, broadcast(cardinalities), ["column_name"])


def count_blanks(raw: DataFrame) -> DataFrame:
    """Count the blank (null, empty or only spaces) and non-blank values in each source column."""
    names = map(quoted, source_columns(raw))
    counts = raw.selectExpr(
        "count(*) AS _rows",
        *(f"count_if(trim({name}) <> '') AS {name}" for name in names),
    )
    return counts.unpivot("_rows", None, "column_name", "present_count").selectExpr(
        "column_name", "_rows - present_count AS blank_count", "present_count"
    )


def count_duplicates(raw: DataFrame) -> DataFrame:
    """Return one row with counts of exact duplicates and of distinct recipient IDs and names."""
    per_recipient = (
        raw.groupBy(*source_columns(raw))
        .agg(count("*").alias("copies"))
        .groupBy(RECIPIENT_ID, "recipient")
        .agg(F.sum("copies").alias("copies"), count("*").alias("filings"))
    )
    total, distinct = (coalesce(F.sum(name), lit(0)) for name in ("copies", "filings"))
    return per_recipient.agg(
        total.alias("total_rows"),
        distinct.alias("distinct_rows"),
        (total - distinct).alias("duplicate_rows"),
        count_distinct_with_null(RECIPIENT_ID).alias("distinct_recipient_ids"),
        count_distinct_with_null("recipient").alias("distinct_recipient_names"),
    )


def first_dates(
    raw: DataFrame, columns: Sequence[str] = DATE_FIELDS, n: int = 20
) -> DataFrame:
    """Return the ``n`` lowest-sorting distinct strings per date column, to find mistyped years."""
    ranked = top_k_per_group(
        value_counts(raw, columns), ["column_name"], ["raw_value"], n, "sort_position"
    )
    return ranked.select("column_name", "sort_position", "raw_value", "row_count")


def non_numeric_amounts(
    raw: DataFrame, columns: Sequence[str] = AMOUNT_FIELDS
) -> DataFrame:
    """Return value counts for amounts that do not match ``PLAIN_NUMBER_PATTERN``."""
    return value_counts(raw, columns, ~col("raw_value").rlike(PLAIN_NUMBER_PATTERN))


def matching_values(
    df: DataFrame, search_terms: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return value counts for values that contain any of the given substrings.

    Args:
        search_terms: Maps each column to the substrings to search for. An empty sequence matches
            every value, including null.
    """
    value = col("raw_value")
    is_match = lit(True)
    for column, substrings in search_terms.items():
        if substrings:
            is_match &= (col("column_name") != column) | contains_any(value, substrings)
    counts = value_counts(df, list(search_terms), is_match)
    return counts.withColumnRenamed("raw_value", "matched_value")


def with_count_rank(counts: DataFrame, value_col: str) -> DataFrame:
    """Add a 1-based ``count_rank`` that orders each column's values by descending frequency."""
    order_by = [desc("row_count"), asc_nulls_last(value_col)]
    ranked = with_running_total(counts, ["column_name"], order_by, lit(1), "count_rank")
    return ranked.withColumn("count_rank", col("count_rank").cast("int"))


def _string_value_counts(
    tables: Mapping[str, DataFrame], condition: Column | None = None
) -> DataFrame:
    return union_all(
        value_counts(df, string_columns(df), condition).withColumn(
            "table_name", lit(name)
        )
        for name, df in tables.items()
    )


def find_encoding_artifacts(
    tables: Mapping[str, DataFrame],
    markers: Sequence[str] = ARTIFACT_MARKERS,
    max_examples: int = 5,
) -> DataFrame:
    """Return the row count and most frequent examples per string column and encoding artifact.

    An empty result means that no artifacts were found.
    """
    value = col("raw_value")
    group_keys = ["table_name", "column_name", "marker"]
    first_chars = sorted({marker[:1] for marker in markers})
    matches = (
        _string_value_counts(tables, contains_any(value, first_chars))
        .withColumn("marker", explode(lit(list(markers))))
        .filter(value.contains(col("marker")))
    )
    totals = matches.groupBy(*group_keys).agg(F.sum("row_count").alias("row_count"))
    samples = (
        top_k_per_group(
            matches, group_keys, [desc("row_count"), value], max_examples, "position"
        )
        .groupBy(*group_keys)
        .agg(sort_array(collect_list(value)).alias("examples"))
    )
    return totals.join(samples, group_keys)


def profile_text_quality(
    tables: Mapping[str, DataFrame], markers: Sequence[str] = MOJIBAKE_SEQUENCES
) -> DataFrame:
    """Count mojibake rows and distinct values per string column. Empty tables are omitted."""
    mojibake_count = when(
        contains_any(col("raw_value"), markers), col("row_count")
    ).otherwise(0)
    return (
        _string_value_counts(tables)
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(mojibake_count).alias("broken_rows"),
            count("raw_value").alias("distinct_values"),
        )
    )


def gifts_per_month(gifts: DataFrame) -> DataFrame:
    """Return the count, total amount and date range of the gifts received in each month."""
    return gifts.groupBy(trunc(RECEIVED_DATE, "month").alias("received_month")).agg(
        count("*").alias("contribution_count"),
        total_amount(),
        F.min(RECEIVED_DATE).alias("first_date"),
        F.max(RECEIVED_DATE).alias("last_date"),
    )


def table_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each table."""
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables.items()
    )

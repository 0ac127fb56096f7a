"""Clean raw filings and parse their string fields into typed columns.

A filing covers four entities: recipient, donor, event and gift. Each has its own cleaning
function that reads only that entity's columns, so a dimension can be built from a pruned scan.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
    trim,
    xxhash64,
    year,
)

from giftledger.functions import addresses, encoding, keys, parsing, text
from giftledger.operators.relational import split_by_bloom_filter, string_columns
from giftledger.schemas import (
    AMOUNT,
    DONOR_KEY,
    DONOR_FIELDS,
    ENTITY,
    EVENT_KEY,
    EVENT_FIELDS,
    GIFT_FIELDS,
    INGESTED_AT,
    LINEAGE_COLUMNS,
    PARTY,
    RECEIVED_DATE,
    RECIPIENT_ID,
    RECIPIENT_FIELDS,
    RETURN_FIELDS,
    SOURCE_FIELDS,
    SOURCE_FILE,
    YEAR,
)

# The 16 free-text fields, which may contain accents and are therefore prone to mojibake.
TEXT_FIELDS = (
    "political_entity",
    "recipient",
    "recipient_last_name",
    "recipient_first_name",
    "recipient_middle_initial",
    "political_party_of_recipient",
    "electoral_district",
    "electoral_event",
    "financial_report",
    "contributor_name",
    "contributor_last_name",
    "contributor_first_name",
    "contributor_middle_initial",
    "contributor_city",
    "contributor_postal_code",
    "leadership_contestant",
)

# Fields used as report labels, where one corrupted character splits a total across two groups.
LABEL_FIELDS = (
    "political_party_of_recipient",
    "electoral_district",
    "recipient",
    "recipient_last_name",
    "electoral_event",
)

# Party name substrings that are unaffected by encoding errors, paired with the canonical label.
PARTY_LABEL_RULES = (
    (("Ralliement", "alin"), "Ralliement Boréalin"),
    (("risson", "Party"), "Parti Hérisson Party"),
)
# Extended rules covering every party name with known accent corruption.
ACCENTED_PARTY_RULES = (
    (("Bloc", "cois"), "Bloc Québécois"),
    (("Rhinoc", "Party"), "Parti Rhinocéros Party"),
    *PARTY_LABEL_RULES,
    (("lan des Clairi",), "Élan des Clairières"),
    (("Union des C", "teaux Givr"), "Union des Côteaux Givrés"),
)

ADDRESS_FIELDS = ("contributor_city", "contributor_province", "contributor_postal_code")
AMOUNT_FIELDS = ("monetary_amount", "non_monetary_amount")
TYPED_FIELDS = (RECIPIENT_ID, "fiscal_election_date", RECEIVED_DATE, *AMOUNT_FIELDS)

ROW_HASH = "_row_hash"


def source_columns(raw: DataFrame) -> list[str]:
    """Return the names of the source columns, excluding lineage columns."""
    return [name for name in raw.columns if name not in LINEAGE_COLUMNS]


def drop_exact_duplicates(raw: DataFrame, keep_hash: bool = False) -> DataFrame:
    """Deduplicate filings, keeping the earliest lineage and adding a ``copies`` count.

    A row with a unique hash has no duplicates, so only its hash is shuffled. The remaining rows
    are grouped by their actual values, so hash collisions are safe. Partial aggregation reduces
    duplicates to one row per task before that shuffle. The hash is the first grouping key, which
    lets Spark sort on one number instead of 27 strings.

    Args:
        keep_hash: Whether to keep the ``_row_hash`` column, for even partitioning downstream.
    """
    fields = [text.quoted(name) for name in source_columns(raw)]
    hashed = raw.withColumn(ROW_HASH, xxhash64(*fields))
    duplicate_hashes = hashed.groupBy(ROW_HASH).count().filter("count > 1")
    candidates, unique_rows = split_by_bloom_filter(
        hashed, duplicate_hashes, [ROW_HASH]
    )
    grouped = candidates.groupBy(ROW_HASH, *fields).agg(
        F.min(struct(INGESTED_AT, SOURCE_FILE)).alias("earliest"),
        count("*").alias("copies"),
    )
    deduplicated = grouped.selectExpr(
        *fields, *(f"earliest.{name}" for name in LINEAGE_COLUMNS), "copies", ROW_HASH
    ).union(unique_rows.selectExpr(*fields, *LINEAGE_COLUMNS, "1L AS copies", ROW_HASH))
    return deduplicated if keep_hash else deduplicated.drop(ROW_HASH)


def repair_text(rows: DataFrame, columns: Sequence[str], **options) -> DataFrame:
    """Repair mojibake in ``columns``, passing ``options`` to ``encoding.repair_mojibake``."""
    return rows.withColumns(
        {name: encoding.repair_mojibake(name, **options) for name in columns}
    )


def repair_all_strings(rows: DataFrame) -> DataFrame:
    """Apply :func:`repair_text` to every string column in the schema."""
    return repair_text(rows, string_columns(rows))


def repair_filing_text(
    raw: DataFrame, fields: Sequence[str] = SOURCE_FIELDS
) -> DataFrame:
    """Repair the free-text ``fields`` and strip the BOM from the entity field, if included."""
    repaired = repair_text(raw, [name for name in fields if name in TEXT_FIELDS])
    if ENTITY in fields:
        return repaired.withColumn(ENTITY, encoding.strip_byte_order_mark(ENTITY))
    return repaired


def standardize_addresses(
    rows: DataFrame, province_aliases: Mapping[str, str] = addresses.PROVINCE_ALIASES
) -> DataFrame:
    """Standardize the donor's city, province and postal code. Expects repaired text."""
    city, province, postal_code = ADDRESS_FIELDS
    return rows.withColumns(
        {
            city: addresses.normalize_city(city),
            province: addresses.normalize_province(province, province_aliases),
            postal_code: addresses.normalize_postal_code(postal_code),
        }
    )


def _parse_recipient_id(raw: DataFrame) -> DataFrame:
    return raw.withColumn(RECIPIENT_ID, parsing.parse_id(trim(RECIPIENT_ID)))


def _parse_event_fields(raw: DataFrame) -> DataFrame:
    date_col = "fiscal_election_date"
    return raw.withColumn(date_col, parsing.parse_date(trim(date_col))).withColumn(
        YEAR, year(date_col)
    )


def _parse_gift_fields(raw: DataFrame) -> DataFrame:
    parsed_cols = {name: parsing.parse_amount(trim(name)) for name in AMOUNT_FIELDS}
    parsed_cols[RECEIVED_DATE] = parsing.parse_date(
        parsing.fix_year_typos(trim(RECEIVED_DATE))
    )
    monetary, non_monetary = (
        coalesce(name, lit(0).cast(AMOUNT)) for name in AMOUNT_FIELDS
    )
    return raw.withColumns(parsed_cols).withColumn(
        "total_amount", monetary + non_monetary
    )


def clean_recipient_fields(raw: DataFrame) -> DataFrame:
    """Repair recipient text, parse the ID, and rename columns to match the star schema."""
    return _parse_recipient_id(
        repair_filing_text(raw, RECIPIENT_FIELDS)
    ).withColumnsRenamed(
        {"recipient": "recipient_name", "political_party_of_recipient": PARTY}
    )


def clean_donor_fields(raw: DataFrame) -> DataFrame:
    """Repair the donor's names, standardize the address, and add the donor's key."""
    cleaned = standardize_addresses(repair_filing_text(raw, DONOR_FIELDS))
    return cleaned.withColumn(DONOR_KEY, keys.contributor_key())


def clean_event_fields(raw: DataFrame) -> DataFrame:
    """Repair the event's name, parse its date, and add its fiscal year and key."""
    return (
        _parse_event_fields(repair_filing_text(raw, EVENT_FIELDS))
        .withColumn("electoral_event", text.null_if_placeholder(col("electoral_event")))
        .withColumn(EVENT_KEY, keys.event_key())
    )


def clean_gift_fields(raw: DataFrame) -> DataFrame:
    """Repair the gift's text, parse its date and amounts, and add its total."""
    optional_fields = ("contribution_given_through", "leadership_contestant")
    repaired = repair_filing_text(raw, RETURN_FIELDS + GIFT_FIELDS)
    return _parse_gift_fields(repaired).withColumns(
        {name: text.null_if_placeholder(col(name)) for name in optional_fields}
    )


def clean_filings(raw: DataFrame) -> DataFrame:
    """Clean and parse filings and add their keys. Invalid values become null; all rows are kept."""
    return (
        raw.transform(clean_recipient_fields)
        .transform(clean_donor_fields)
        .transform(clean_event_fields)
        .transform(clean_gift_fields)
    )


def typed_fields(raw: DataFrame) -> DataFrame:
    """Return each row's parsed ID, dates and amounts, with a count of parse failures."""
    present_count = sum(text.is_present(name).cast("int") for name in TYPED_FIELDS)
    parsed_count = sum(isnotnull(name).cast("int") for name in TYPED_FIELDS)
    parsed = _parse_gift_fields(
        _parse_event_fields(
            _parse_recipient_id(raw.withColumn("filled_fields", present_count))
        )
    )
    return parsed.select(
        RECIPIENT_ID,
        "fiscal_election_date",
        YEAR,
        RECEIVED_DATE,
        *AMOUNT_FIELDS,
        "total_amount",
        (col("filled_fields") - parsed_count).alias("lost_fields"),
    )


def address_changes(raw: DataFrame) -> DataFrame:
    """Return each distinct raw address with its standardized form and row count."""
    parts = ("city", "province", "postal_code")
    raw_addresses = (
        raw.groupBy(*ADDRESS_FIELDS)
        .agg(count("*").alias("row_count"))
        .selectExpr("*", *(f"contributor_{part} AS raw_{part}" for part in parts))
    )
    return standardize_addresses(
        repair_filing_text(raw_addresses, ADDRESS_FIELDS)
    ).selectExpr(
        *(f"raw_{part}" for part in parts),
        *(f"contributor_{part} AS {part}" for part in parts),
        "row_count",
    )


def replace_letters(
    raw: DataFrame,
    columns: Sequence[str] = LABEL_FIELDS,
    replacements: Sequence[tuple[str, str]] = encoding.MOJIBAKE_REPLACEMENTS,
) -> DataFrame:
    """Apply the literal ``replacements`` to ``columns``, in order."""
    return raw.withColumns(
        {name: text.replace_literals(col(name), replacements) for name in columns}
    )


def letter_changes(
    raw: DataFrame,
    columns: Sequence[str] = LABEL_FIELDS,
    replacements: Sequence[tuple[str, str]] = encoding.MOJIBAKE_REPLACEMENTS,
) -> DataFrame:
    """Return each distinct value that :func:`replace_letters` changes, before and after."""
    value_counts = (
        raw.unpivot([], list(columns), "column_name", "old_value")
        .filter(
            text.contains_any(
                col("old_value"), sorted({old[:1] for old, _ in replacements})
            )
        )
        .groupBy("column_name", "old_value")
        .agg(count("*").alias("row_count"))
        .selectExpr("column_name", "old_value", "old_value AS new_value", "row_count")
    )
    return replace_letters(value_counts, ["new_value"], replacements).filter(
        "new_value <> old_value"
    )


def party_label_changes(
    raw: DataFrame, rules: Iterable[tuple[Sequence[str], str]] = PARTY_LABEL_RULES
) -> DataFrame:
    """Return each distinct raw party label with its canonical label and row count."""
    return (
        raw.groupBy(col("political_party_of_recipient").alias("raw_label"))
        .agg(count("*").alias("row_count"))
        .select(
            "raw_label",
            text.canonical_label(col("raw_label"), rules).alias(PARTY),
            "row_count",
        )
    )

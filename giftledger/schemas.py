"""Column names and types of the stored tables."""

from collections.abc import Iterable

AMOUNT = "decimal(12,2)"
MONEY = "decimal(14,2)"
PERCENT = "decimal(5,2)"

DONOR_KEY = "contributor_key"
RECIPIENT_ID = "recipient_id"
EVENT_KEY = "electoral_event_key"
YEAR = "fiscal_year"
PARTY = "political_party"
DISTRICT = "electoral_district"
ENTITY = "political_entity"
RECEIVED_DATE = "contribution_received_date"

SOURCE_FILE = "_source_file"
INGESTED_AT = "_ingested_at"
TRANSFORMED_AT = "_transformed_at"
AGGREGATED_AT = "_aggregated_at"
LINEAGE_COLUMNS = (SOURCE_FILE, INGESTED_AT)

# The 27 fields of a filing, in source file order, grouped by entity.
RECIPIENT_FIELDS = (
    "political_entity",
    "recipient_id",
    "recipient",
    "recipient_last_name",
    "recipient_first_name",
    "recipient_middle_initial",
    "political_party_of_recipient",
    "electoral_district",
)
EVENT_FIELDS = ("electoral_event", "fiscal_election_date")
RETURN_FIELDS = (
    "form_id",
    "financial_report",
    "part_number_of_return",
    "financial_report_part",
)
DONOR_FIELDS = (
    "contributor_type",
    "contributor_name",
    "contributor_last_name",
    "contributor_first_name",
    "contributor_middle_initial",
    "contributor_city",
    "contributor_province",
    "contributor_postal_code",
)
GIFT_FIELDS = (
    "contribution_received_date",
    "monetary_amount",
    "non_monetary_amount",
    "contribution_given_through",
    "leadership_contestant",
)
SOURCE_FIELDS = (
    RECIPIENT_FIELDS + EVENT_FIELDS + RETURN_FIELDS + DONOR_FIELDS + GIFT_FIELDS
)

# Non-key attributes of each dimension. The donor dimension uses DONOR_FIELDS.
RECIPIENT_ATTRIBUTES = (
    "recipient_name",
    "recipient_last_name",
    "recipient_first_name",
    "recipient_middle_initial",
    ENTITY,
    PARTY,
    DISTRICT,
)
EVENT_ATTRIBUTES = (*EVENT_FIELDS, YEAR)

# Fact table columns, excluding the ID and audit columns.
GIFT_COLUMNS = (
    RECIPIENT_ID,
    DONOR_KEY,
    EVENT_KEY,
    *RETURN_FIELDS,
    RECEIVED_DATE,
    "monetary_amount",
    "non_monetary_amount",
    "total_amount",
    "leadership_contestant",
)


def string_columns_ddl(names: Iterable[str]) -> str:
    """Build a DDL schema that declares each of ``names`` as a string column."""
    return ", ".join(f"`{name}` string" for name in names)

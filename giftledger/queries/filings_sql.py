"""DuckDB reference SQL for the bronze table queries."""

from giftledger.queries.common_sql import (
    WHITESPACE_CHARS,
    blank,
    normalize_postal_code,
    repair_encoding,
    upper,
)

_TEXT_COLUMNS = """political_entity recipient recipient_last_name recipient_first_name
    recipient_middle_initial political_party_of_recipient electoral_district electoral_event
    financial_report contributor_name contributor_last_name contributor_first_name
    contributor_middle_initial contributor_city contributor_postal_code
    leadership_contestant""".split()

RECIPIENT_COLUMNS = """recipient_name recipient_last_name recipient_first_name
    recipient_middle_initial political_entity political_party electoral_district""".split()

DONOR_COLUMNS = (
    """contributor_type contributor_name contributor_last_name contributor_first_name
    contributor_middle_initial contributor_city contributor_province
    contributor_postal_code""".split()
)


def _cast_if_matches(expr: str, pattern: str, data_type: str) -> str:
    return f"if(regexp_full_match({expr}, '{pattern}'), TRY_CAST({expr} AS {data_type}), NULL)"


def parse_date(expr: str) -> str:
    """Return SQL that strictly parses ``expr`` as a date, yielding null if it is invalid."""
    nonzero_year_expr = f"CASE WHEN {expr} NOT LIKE '0000%' THEN {expr} END"
    return _cast_if_matches(nonzero_year_expr, "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "DATE")


def _parse_amount(column: str) -> str:
    return _cast_if_matches(
        f"trim({column}, ' ')", r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", "DECIMAL(12,2)"
    )


def _hash_key(*parts: str) -> str:
    return (
        "sha256(" + " || '|' || ".join(f"coalesce({upper(p)}, '')" for p in parts) + ")"
    )


_PARSE_EXPRESSIONS = {
    "recipient_id": _cast_if_matches(
        "trim(recipient_id, ' ')", "[+-]?[0-9]+", "BIGINT"
    ),
    "fiscal_election_date": parse_date("trim(fiscal_election_date, ' ')"),
    "contribution_received_date": parse_date(
        "regexp_replace(trim(contribution_received_date, ' '), '^0025-', '2025-')"
    ),
    "monetary_amount": _parse_amount("monetary_amount"),
    "non_monetary_amount": _parse_amount("non_monetary_amount"),
}
_TYPED_COLUMNS = ", ".join(
    f"{expr} AS {column}" for column, expr in _PARSE_EXPRESSIONS.items()
)
_TOTAL = (
    "(coalesce(monetary_amount, 0) + coalesce(non_monetary_amount, 0))::DECIMAL(13,2)"
)

_NORMALIZED_PROVINCE_TEXT = (
    r"regexp_replace(upper(trim(contributor_province, ' ')), '\.$', '')"
)
_PROVINCE = f"""CASE
    WHEN {_NORMALIZED_PROVINCE_TEXT} IN ('AB', 'BC', 'MB', 'NB', 'NL', 'NS', 'NT', 'NU', 'ON', 'PE', 'QC', 'SK',
                         'YT') THEN {_NORMALIZED_PROVINCE_TEXT}
    WHEN {_NORMALIZED_PROVINCE_TEXT} = 'ALBERTA' THEN 'AB'
    WHEN {_NORMALIZED_PROVINCE_TEXT} = 'BRITISH COLUMBIA' THEN 'BC'
    WHEN {_NORMALIZED_PROVINCE_TEXT} IN ('ONT', 'ONTARIO') THEN 'ON'
    WHEN {_NORMALIZED_PROVINCE_TEXT} = 'PEI' THEN 'PE'
    WHEN {_NORMALIZED_PROVINCE_TEXT} = 'SASKATCHEWAN' THEN 'SK'
    WHEN {_NORMALIZED_PROVINCE_TEXT} = 'AQC' OR regexp_matches({_NORMALIZED_PROVINCE_TEXT}, 'QU|BEC') THEN 'QC' END"""


def _repair_filings(table: str) -> str:
    return rf"""(
        SELECT * REPLACE (
            regexp_replace(political_entity, '^(ï»¿|\x{{FEFF}})', '') AS political_entity)
        FROM {repair_encoding(table, _TEXT_COLUMNS)})"""


def clean_filings(table: str) -> str:
    """Return a subquery that cleans the filings in ``table``, casts types and adds hash keys."""
    return f"""(
        SELECT *, recipient AS recipient_name, political_party_of_recipient AS political_party,
            year(fiscal_election_date)::INT AS fiscal_year, {_TOTAL} AS total_amount,
            {_hash_key("contributor_last_name", "contributor_first_name", "contributor_postal_code")}
                AS contributor_key,
            {_hash_key("electoral_event", "fiscal_election_date::VARCHAR")} AS electoral_event_key
        FROM (
            SELECT * REPLACE ({_TYPED_COLUMNS},
                {upper("contributor_city")} AS contributor_city,
                {_PROVINCE} AS contributor_province,
                {normalize_postal_code("contributor_postal_code")} AS contributor_postal_code,
                nullif(nullif(electoral_event, ''), 'None') AS electoral_event,
                nullif(nullif(leadership_contestant, ''), 'None') AS leadership_contestant)
            FROM {_repair_filings(table)}))"""


def _latest_per_key(key: str, columns: list[str]) -> str:
    tiebreakers = ", ".join(f"{column} NULLS LAST" for column in columns)
    return f"""
        SELECT {key}, {", ".join(columns)} FROM {clean_filings("raw_contributions")}
        WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY _ingested_at DESC, {tiebreakers}) = 1"""


def _unpivot_columns(columns: str) -> str:
    return f"""(
        SELECT column_name, raw_value FROM (SELECT {columns} FROM raw_contributions)
        UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*))))"""


_SOURCE_COLUMNS = "* EXCLUDE (_source_file, _ingested_at)"

DISTINCT_FILINGS = f"""
    SELECT {_SOURCE_COLUMNS},
        first(_source_file ORDER BY _ingested_at, _source_file) AS _source_file,
        min(_ingested_at) AS _ingested_at, count(*) AS copies
    FROM raw_contributions GROUP BY ALL"""

REPAIRED_TEXT = (
    f"SELECT {', '.join(_TEXT_COLUMNS)} FROM {_repair_filings('raw_contributions')}"
)

STANDARD_ADDRESSES = f"""
    WITH filed AS (
        SELECT *, contributor_city AS raw_city, contributor_province AS raw_province,
            contributor_postal_code AS raw_postal_code
        FROM raw_contributions)
    SELECT raw_city, raw_province, raw_postal_code, contributor_city AS city,
        contributor_province AS province, contributor_postal_code AS postal_code,
        count(*) AS row_count
    FROM {clean_filings("filed")} GROUP BY ALL"""

_PARSE_FAILURE_COUNT = " + ".join(
    f"(NOT {blank(column)} AND ({expr}) IS NULL)::INT"
    for column, expr in _PARSE_EXPRESSIONS.items()
)

TYPED_FIELDS = f"""
    SELECT recipient_id, fiscal_election_date, year(fiscal_election_date)::INT AS fiscal_year,
        contribution_received_date, monetary_amount, non_monetary_amount,
        {_TOTAL} AS total_amount, lost_fields
    FROM (SELECT {_PARSE_FAILURE_COUNT} AS lost_fields, {_TYPED_COLUMNS} FROM raw_contributions)"""

_LABEL_COLUMNS = """political_party_of_recipient, electoral_district, recipient, recipient_last_name,
    electoral_event"""

LETTER_CHANGES = f"""
    SELECT column_name, raw_value AS old_value,
        raw_value.replace('Ã©', 'é').replace('Ã¨', 'è').replace('Ã‰', 'É')
            .replace('ÃÂ©', 'é').replace('ÃÂ¨', 'è').replace('ÃÂ‰', 'É') AS new_value,
        count(*) AS row_count
    FROM {_unpivot_columns(_LABEL_COLUMNS)} WHERE new_value <> old_value GROUP BY ALL"""

PARTY_LABELS = """
    SELECT political_party_of_recipient AS raw_label,
        CASE WHEN raw_label LIKE '%Ralliement%' AND raw_label LIKE '%alin%'
                THEN 'Ralliement Boréalin'
            WHEN raw_label LIKE '%risson%' AND raw_label LIKE '%Party%' THEN 'Parti Hérisson Party'
            ELSE raw_label END AS political_party,
        count(*) AS row_count
    FROM raw_contributions GROUP BY ALL"""

RECIPIENT_DIMENSION = _latest_per_key("recipient_id", RECIPIENT_COLUMNS)

CONTRIBUTOR_DIMENSION = _latest_per_key("contributor_key", DONOR_COLUMNS)

EVENT_DIMENSION = _latest_per_key(
    "electoral_event_key", ["electoral_event", "fiscal_election_date", "fiscal_year"]
)

FACT_WITHOUT_IDS = f"""
    SELECT recipient_id, contributor_key, electoral_event_key, form_id, financial_report,
        part_number_of_return, financial_report_part, contribution_received_date, monetary_amount,
        non_monetary_amount, total_amount, leadership_contestant
    FROM {clean_filings(f"({DISTINCT_FILINGS})")}"""

_CATEGORY_COLUMNS = """political_entity, electoral_event, contributor_type, contributor_province,
    political_party_of_recipient, contribution_given_through, financial_report_part"""

CATEGORY_FREQUENCIES = f"""
    SELECT column_name, raw_value, count(*) AS row_count,
        count(*) OVER (PARTITION BY column_name) AS distinct_values
    FROM {_unpivot_columns(_CATEGORY_COLUMNS)} GROUP BY column_name, raw_value"""

BLANK_COUNTS = f"""
    SELECT column_name, count(*) FILTER (is_blank) AS blank_count,
        count(*) FILTER (NOT is_blank) AS present_count
    FROM (SELECT column_name FROM (DESCRIBE SELECT {_SOURCE_COLUMNS} FROM raw_contributions))
    LEFT JOIN (SELECT column_name, {blank("raw_value")} AS is_blank FROM {_unpivot_columns(_SOURCE_COLUMNS)})
        USING (column_name)
    GROUP BY column_name"""

DUPLICATE_COUNTS = f"""
    SELECT (SELECT count(*) FROM raw_contributions) AS total_rows,
        (SELECT count(*) FROM ({DISTINCT_FILINGS})) AS distinct_rows,
        (SELECT coalesce(sum(copies - 1), 0)::BIGINT FROM ({DISTINCT_FILINGS})) AS duplicate_rows,
        (SELECT count(DISTINCT [recipient_id]) FROM raw_contributions) AS distinct_recipient_ids,
        (SELECT count(DISTINCT [recipient]) FROM raw_contributions) AS distinct_recipient_names"""

FIRST_DATES = f"""
    SELECT column_name,
        (row_number() OVER (PARTITION BY column_name ORDER BY raw_value NULLS FIRST))::INT
            AS sort_position,
        raw_value, count(*) AS row_count
    FROM {_unpivot_columns("fiscal_election_date, contribution_received_date")}
    GROUP BY column_name, raw_value QUALIFY sort_position <= 20"""

NON_NUMERIC_AMOUNTS = rf"""
    SELECT column_name, raw_value, count(*) AS row_count
    FROM {_unpivot_columns("monetary_amount, non_monetary_amount")}
    WHERE NOT regexp_full_match(raw_value, '[{WHITESPACE_CHARS}]*-?[0-9]+\.?[0-9]*[{WHITESPACE_CHARS}]*') GROUP BY ALL"""

EXACT_CARDINALITY = f"""
    SELECT column_name, count(raw_value) AS non_null_count,
        count(DISTINCT raw_value) AS distinct_values
    FROM {_unpivot_columns(_SOURCE_COLUMNS)} GROUP BY column_name"""

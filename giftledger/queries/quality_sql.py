"""DuckDB reference SQL for the data quality queries on the star schema."""

from giftledger.queries.common_sql import (
    MONEY,
    WHITESPACE_CHARS,
    blank,
    normalize_postal_code,
    remove_pattern,
)
from giftledger.queries.compliance_sql import DONOR_YEAR_TOTALS
from giftledger.queries.filings_sql import DONOR_COLUMNS, RECIPIENT_COLUMNS

STRING_COLUMNS = {
    "contributions": """contributor_key electoral_event_key form_id financial_report
        part_number_of_return financial_report_part leadership_contestant _source_file""".split(),
    "contributors": ["contributor_key", *DONOR_COLUMNS],
    "recipients": RECIPIENT_COLUMNS,
    "electoral_events": ["electoral_event_key", "electoral_event"],
}

STRING_CELLS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS cell FROM {table}"
    for table, columns in STRING_COLUMNS.items()
    for column in columns
)

TABLE_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
        (SELECT count(*) FROM (DESCRIBE {table}))::INT AS column_count FROM {table}"""
    for table in STRING_COLUMNS
)

MATCHING_VALUES = """
    SELECT column_name, matched_value, count(*) AS row_count,
        (row_number() OVER (PARTITION BY column_name
            ORDER BY count(*) DESC, matched_value NULLS LAST))::INT AS count_rank
    FROM (
        SELECT 'political_party' AS column_name, political_party AS matched_value FROM recipients
        WHERE regexp_matches(political_party, 'Bloc|Parti')
        UNION ALL SELECT 'electoral_district', electoral_district FROM recipients
        WHERE regexp_matches(electoral_district, 'bec|ivi|te-')
        UNION ALL SELECT 'contributor_city', contributor_city FROM contributors
        WHERE contains(contributor_city, 'MONTR')
        UNION ALL SELECT 'contributor_province', contributor_province FROM contributors)
    GROUP BY column_name, matched_value"""

ENCODING_ARTIFACTS = f"""
    SELECT table_name, column_name, marker, sum(copies)::BIGINT AS row_count,
        list_sort(list(cell ORDER BY copies DESC, cell)[1:5]) AS examples
    FROM (SELECT *, count(*) AS copies FROM ({STRING_CELLS}) GROUP BY ALL)
    JOIN (SELECT unnest(['Â', 'Ã¯Â»Â¿', 'Ã©', 'Ã¨', 'Ã´', 'Ãª', 'Ã§']) AS marker)
        ON contains(cell, marker)
    GROUP BY ALL"""

_HAS_FIRST_AND_LAST_NAME = (
    f"NOT {blank('contributor_first_name')} AND NOT {blank('contributor_last_name')}"
)
_NON_LETTER_PATTERN = f"[^A-Za-z{WHITESPACE_CHARS}]"
_FULL_NAME = f"""trim(regexp_replace(
    CASE WHEN {_HAS_FIRST_AND_LAST_NAME}
        THEN concat_ws(' ',
            contributor_first_name, contributor_middle_initial, contributor_last_name)
        ELSE upper({remove_pattern("contributor_name", _NON_LETTER_PATTERN)}) END,
    '[{WHITESPACE_CHARS}]+', ' ', 'g'), ' ')"""


def _clean_name_part(column: str) -> str:
    return f"if({blank(column)}, {column}, upper(trim({remove_pattern(column, _NON_LETTER_PATTERN)}, ' '))) AS {column}"


CLEANED_CONTRIBUTORS = f"""
    SELECT * REPLACE ({_FULL_NAME} AS contributor_name) FROM (
        SELECT * REPLACE (
            {_clean_name_part("contributor_first_name")}, {_clean_name_part("contributor_last_name")},
            if({blank("contributor_middle_initial")}, NULL,
                upper({remove_pattern("contributor_middle_initial", "[^A-Za-z]")}))
                AS contributor_middle_initial,
            {normalize_postal_code("contributor_postal_code")} AS contributor_postal_code)
        FROM contributors)"""

NAME_VARIANTS = f"""
    SELECT {_FULL_NAME} AS normalized, count(DISTINCT contributor_name) AS variations,
        list_sort(list_distinct(list(contributor_name))) AS examples
    FROM contributors GROUP BY ALL HAVING variations >= 2"""

NAME_SPELLINGS = f"""
    SELECT *, count(*) OVER (PARTITION BY normalized) AS variations FROM (
        SELECT {_FULL_NAME} AS normalized, contributor_name, count(*) AS donor_count
        FROM contributors WHERE contributor_name IS NOT NULL GROUP BY ALL)
    QUALIFY variations >= 2"""

CLEANING_METRICS = f"""
    SELECT count(*) AS total_rows, count(DISTINCT [old_name]) AS names_before,
        count(DISTINCT [contributor_name]) AS names_after,
        names_before - names_after AS names_resolved,
        count(*) FILTER ({_HAS_FIRST_AND_LAST_NAME}) AS rebuilt_count,
        total_rows - rebuilt_count AS fallback_count,
        count(*) FILTER (regexp_matches(old_code, '[{WHITESPACE_CHARS}]')) AS postal_spaces_before,
        count(*) FILTER (regexp_matches(contributor_postal_code, '[{WHITESPACE_CHARS}]'))
            AS postal_spaces_after
    FROM ({CLEANED_CONTRIBUTORS})
    JOIN (
        SELECT contributor_key, contributor_name AS old_name, contributor_postal_code AS old_code
        FROM contributors) USING (contributor_key)"""

_NORMALIZED_DONORS = f"""
    SELECT contributor_key AS key, contributor_city AS city,
        upper({remove_pattern("strip_accents(contributor_last_name)", "[^A-Za-z]")}) AS surname,
        upper({remove_pattern("strip_accents(contributor_first_name)", "[^A-Za-z]")}) AS given,
        {normalize_postal_code("contributor_postal_code")} AS postal_code
    FROM contributors WHERE surname <> '' AND given <> ''"""

FUZZY_DONOR_PAIRS = f"""
    WITH donors AS ({_NORMALIZED_DONORS})
    SELECT a.key AS left_key, b.key AS right_key, postal_code,
        levenshtein(a.surname || ' ' || a.given, b.surname || ' ' || b.given)::INT AS edit_distance
    FROM donors a JOIN donors b USING (postal_code)
    WHERE postal_code <> '' AND a.key < b.key AND edit_distance <= 2"""

DONOR_IDENTITIES = f"""
    WITH RECURSIVE donors AS ({_NORMALIZED_DONORS}),
    links AS (
        SELECT a.key AS source, b.key AS target FROM donors a JOIN donors b USING (surname)
        WHERE (a.postal_code = b.postal_code AND a.postal_code <> '' AND a.given[1] = b.given[1])
            OR (a.given = b.given AND a.city = b.city AND NOT {blank("a.city")})),
    reached AS (
        SELECT contributor_key, contributor_key AS other FROM contributors
        UNION SELECT contributor_key, target FROM reached JOIN links ON other = source)
    SELECT contributor_key, min(other) AS identity_key, count(*) AS identity_size
    FROM reached GROUP BY ALL"""

RESOLVED_CAP_BREACHES = f"""
    SELECT coalesce(identity_key, contributor_key) AS identity_key, fiscal_year,
        count(*) AS key_count, sum(total)::{MONEY} AS total_donated_amount,
        (sum(total) - 3425)::{MONEY} AS refund_amount,
        count(*) FILTER (total > 3425) = 0 AS is_hidden
    FROM (SELECT *, total_donated_amount AS total FROM ({DONOR_YEAR_TOTALS}))
    LEFT JOIN ({DONOR_IDENTITIES}) USING (contributor_key)
    GROUP BY ALL HAVING sum(total) > 3425"""

"""Shared DuckDB SQL fragments for the reference queries.

The reference queries avoid the library's constants so that they also validate those values.
"""

MONEY = "DECIMAL(14,2)"

# ASCII whitespace characters, for use inside a regex character class.
WHITESPACE_CHARS = r" \t\n\v\f\r"


def _rounded_hundredths(dividend: str, divisor: str) -> str:
    """Divide integers, round half away from zero and scale by 0.01. Doubles would be inexact."""
    numerator = f"({dividend})::HUGEINT"
    denominator = f"nullif({divisor}, 0)::HUGEINT"
    magnitude = (
        f"(2 * abs({numerator}) + abs({denominator})) // (2 * abs({denominator}))"
    )
    return f"(sign({numerator}) * sign({denominator}) * ({magnitude}))::DECIMAL(30,0) * 0.01"


def mean(total: str, count: str) -> str:
    """Return SQL for ``total / count``, rounded to the nearest cent."""
    return f"({_rounded_hundredths(f'{total} * 100', count)})::{MONEY}"


def percent(part: str, total: str) -> str:
    """Return SQL for ``part`` as a percentage of ``total``."""
    ratio = _rounded_hundredths(f"{part}::DECIMAL(30,2) * 1000000", f"{total} * 100")
    return f"TRY_CAST({ratio} AS DECIMAL(5,2))"


def blank(expr: str) -> str:
    """Return SQL that checks whether ``expr`` is null, empty or only spaces."""
    return f"(coalesce(trim({expr}, ' '), '') = '')"


def upper(expr: str) -> str:
    """Return SQL that uppercases ``expr``, expanding sharp s to SS per Unicode casing rules."""
    return f"upper(replace({expr}, 'ß', 'SS'))"


def remove_pattern(expr: str, pattern: str) -> str:
    """Return SQL that removes all matches of ``pattern`` from ``expr``."""
    return f"regexp_replace({expr}, '{pattern}', '', 'g')"


def normalize_postal_code(expr: str) -> str:
    """Return SQL that removes whitespace from a postal code and uppercases it."""
    return upper(remove_pattern(expr, f"[{WHITESPACE_CHARS}]"))


def repair_encoding(table: str, columns: list[str]) -> str:
    """Return a subquery on ``table`` that repairs up to two layers of mojibake in ``columns``."""

    def decode_column(column: str) -> str:
        code_points = f"[printf('%02x', unicode(letter)) FOR letter IN string_split({column}, '')]"
        return rf"""CASE WHEN contains({column}, 'Ã') AND NOT regexp_matches({column}, '[^\x00-\xFF]')
            THEN coalesce(TRY(decode(unhex(array_to_string({code_points}, '')))), {column})
            ELSE {column} END AS {column}"""

    decode_exprs = ", ".join(map(decode_column, columns))
    cleanup_exprs = ", ".join(
        f"trim(replace({column}, 'Â', ''), ' ') AS {column}" for column in columns
    )
    return f"""(SELECT * REPLACE ({cleanup_exprs}) FROM (
        SELECT * REPLACE ({decode_exprs}) FROM (SELECT * REPLACE ({decode_exprs}) FROM {table})))"""


def cap_status(total: str) -> str:
    """Return SQL that classifies an annual total relative to the contribution cap."""
    return f"""CASE WHEN {total} > 3425 THEN 'over_cap' WHEN {total} = 3425 THEN 'at_cap'
        WHEN {total} >= 3000 THEN 'approaching_cap' ELSE 'under_cap' END"""


def refund(total: str) -> str:
    """Return SQL for the amount by which an annual total exceeds the cap."""
    return f"(CASE WHEN {total} > 3425 THEN {total} - 3425 ELSE 0 END)::{MONEY}"


GIFTS = """(
    SELECT *, coalesce(contributor_province, 'Unknown') AS province
    FROM contributions
    LEFT JOIN electoral_events USING (electoral_event_key)
    LEFT JOIN recipients USING (recipient_id)
    LEFT JOIN contributors USING (contributor_key))"""

MONETARY = f"sum(monetary_amount)::{MONEY}"
NON_MONETARY = f"sum(non_monetary_amount)::{MONEY}"
TOTAL = f"sum(total_amount)::{MONEY}"
DONORS = "count(DISTINCT contributor_key)"
MEAN_GIFT = mean("sum(monetary_amount)", "count(monetary_amount)")
MEDIAN_GIFT = f"quantile_disc(monetary_amount, 0.5)::{MONEY}"
PARTY_LIST = (
    "coalesce(string_agg(DISTINCT political_party, ', ' ORDER BY political_party), '')"
)

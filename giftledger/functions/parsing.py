"""Strict parsers for raw filing fields. Invalid values become null regardless of ANSI mode.

Spark's casts are too permissive on their own: they accept 2025 as a date and 1e3 as an amount. Each
parser therefore validates the text against a regex before casting.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

from giftledger.schemas import AMOUNT

_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"[+-]?(\d+(\.\d*)?|\.\d+)"
_DATE_PATTERN = r"(?!0000)\d{4}-\d{1,2}-\d{1,2}"

# Known year typos in filings, mapped to their corrections.
YEAR_TYPOS = {"0025": "2025"}


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_id(text: Column) -> Column:
    """Parse a 64-bit integer."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "bigint")


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal, rounded to cents. Values with commas or currency signs become null."""
    return _cast_if_matches(text, _DECIMAL_PATTERN, AMOUNT)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in year-month-day format with a four-digit year."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def fix_year_typos(date_text: Column, typos: Mapping[str, str] = YEAR_TYPOS) -> Column:
    """Correct a mistyped year at the start of a date string."""
    for typo, correction in typos.items():
        date_text = regexp_replace(date_text, f"^{typo}-", f"{correction}-")
    return date_text

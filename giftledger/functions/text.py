"""General text expressions. Trimming removes only spaces, and whitespace matching is ASCII-only."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, replace, trim, when

# Strings that represent missing values in filings.
PLACEHOLDERS = ("None", "")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def or_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces. Never returns null."""
    return trim(or_empty(text)) == ""


def is_present(text: Column | str) -> Column:
    """Return the negation of :func:`is_blank`."""
    return ~is_blank(text)


def null_if_placeholder(
    text: Column, placeholders: Sequence[str] = PLACEHOLDERS
) -> Column:
    """Replace the text with null if its trimmed value is in ``placeholders`` (case-sensitive)."""
    return when(~trim(text).isin(*placeholders), text)


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return trim(regexp_replace(text, r"\s+", " "))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the literal ``substrings``."""
    return reduce(operator.or_, map(text.contains, substrings), lit(False))


def replace_literals(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    """Apply the literal ``(old, new)`` replacements sequentially."""
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text


def canonical_label(text: Column, rules: Iterable[tuple[Sequence[str], str]]) -> Column:
    """Return the label of the first matching rule, or the original text if none matches.

    A ``(substrings, label)`` rule matches when the text contains all of its substrings.
    """
    labels = [
        when(reduce(operator.and_, map(text.contains, substrings)), label)
        for substrings, label in rules
    ]
    return coalesce(*labels, text)

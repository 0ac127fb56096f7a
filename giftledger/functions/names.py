"""Expressions that normalize personal names."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    length,
    octet_length,
    regexp_replace,
    translate,
    upper,
    when,
)

from giftledger.functions.text import is_present, or_empty, normalize_whitespace

# No code point above the Angstrom sign decomposes into an ASCII letter.
_MAX_ACCENTED_CODE_POINT = 0x212B


@cache
def base_letters() -> dict[str, str]:
    """Map accented characters to their ASCII base letters using canonical decomposition (NFD)."""
    characters = map(chr, range(0x80, _MAX_ACCENTED_CODE_POINT + 1))
    base_by_char = {char: unicodedata.normalize("NFD", char)[0] for char in characters}
    return {
        char: base
        for char, base in base_by_char.items()
        if base.isascii() and base.isalpha()
    }


def strip_accents(name: Column | str) -> Column:
    """Replace each accented Latin letter with its base letter."""
    base_by_char = base_letters()
    return translate(name, "".join(base_by_char), "".join(base_by_char.values()))


def letters_only(name: Column | str) -> Column:
    """Keep only ASCII letters and uppercase the result."""
    return upper(regexp_replace(name, "[^A-Za-z]", ""))


def letters_and_spaces(name: Column | str) -> Column:
    """Keep only ASCII letters and whitespace, and uppercase the result."""
    return upper(regexp_replace(name, r"[^A-Za-z\s]", ""))


def normalize_name(name: Column | str) -> Column:
    """Normalize a name for matching: Côté to COTE, O'Neil to ONEIL, and null to empty."""
    name = or_empty(name)
    is_ascii = length(name) == octet_length(name)
    return letters_only(when(is_ascii, name).otherwise(strip_accents(name)))


def has_name_parts() -> Column:
    """Check whether a donor has both a first and a last name."""
    return is_present("contributor_first_name") & is_present("contributor_last_name")


def full_name() -> Column:
    """Format a donor's name as "first initial last".

    If the first or last name is blank, fall back to the uppercased ASCII letters and spaces of
    ``contributor_name``.
    """
    joined_name = concat_ws(
        " ",
        "contributor_first_name",
        "contributor_middle_initial",
        "contributor_last_name",
    )
    return normalize_whitespace(
        when(has_name_parts(), joined_name).otherwise(
            letters_and_spaces("contributor_name")
        )
    )

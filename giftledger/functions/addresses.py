"""Expressions that standardize Canadian addresses."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    regexp_replace,
    trim,
    try_element_at,
    upper,
    when,
)

# Province and territory codes.
PROVINCE_CODES = (
    "AB",
    "BC",
    "MB",
    "NB",
    "NL",
    "NS",
    "NT",
    "NU",
    "ON",
    "PE",
    "QC",
    "SK",
    "YT",
)

# Other accepted spellings, in upper case and without a trailing dot.
PROVINCE_ALIASES = {
    "ALBERTA": "AB",
    "BRITISH COLUMBIA": "BC",
    "ONT": "ON",
    "ONTARIO": "ON",
    "PEI": "PE",
    "AQC": "QC",
    "SASKATCHEWAN": "SK",
}

# The accent in Québec gets corrupted in many ways, so match the letters on either side of it.
QUEBEC_PATTERN = "QU|BEC"

# Spellings of Montréal and its boroughs that are accepted without an accent.
MONTREAL_SPELLINGS = (
    "MONTREAL",
    "MONTREAL-NORD",
    "MONTREAL-OUEST",
    "MONTREAL OUEST",
    "MONTREAL WEST",
    "MONTREAL-LACHINE",
    "MONTREAL. ARR ST LAURENT",
)


def normalize_province(
    province: Column | str, aliases: Mapping[str, str] = PROVINCE_ALIASES
) -> Column:
    """Return the two-letter province code, or null if the spelling is not recognized."""
    normalized = regexp_replace(upper(trim(province)), r"\.\z", "")
    code_by_name = {code: code for code in PROVINCE_CODES} | dict(aliases)
    lookup = create_map(
        *(lit(text) for entry in code_by_name.items() for text in entry)
    )
    return coalesce(
        try_element_at(lookup, normalized), when(normalized.rlike(QUEBEC_PATTERN), "QC")
    )


def normalize_postal_code(code: Column | str) -> Column:
    """Uppercase the postal code and remove whitespace. The format is not validated."""
    return upper(regexp_replace(code, r"\s+", ""))


def normalize_city(city: Column | str) -> Column:
    """Trim and uppercase the city name."""
    return upper(trim(city))


def canonicalize_city(
    city: Column | str,
    label: str = "MONTRÉAL",
    prefix: str = "MONTR",
    suffix: str = "AL",
    valid_spellings: Sequence[str] = MONTREAL_SPELLINGS,
) -> Column:
    """Uppercase the city and replace corrupted spellings of one city name with ``label``.

    If the value starts with ``prefix`` and is not in ``valid_spellings``, each non-greedy match
    from ``prefix`` to ``suffix`` is replaced. Other text, such as a borough, is preserved.
    """
    upper_city = upper(city)
    pattern = f"(?s){re.escape(prefix)}.*?{re.escape(suffix)}"
    is_corrupted = upper_city.startswith(prefix) & ~upper_city.isin(*valid_spellings)
    return when(is_corrupted, regexp_replace(upper_city, pattern, label)).otherwise(
        upper_city
    )

"""Deterministic hash keys. Every job computes the same key for the same input, with no lookup."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    lower,
    sha2,
    substr,
    unhex,
    upper,
    when,
)

from giftledger.functions.text import or_empty, quoted

_DIGEST_BYTES = 32


def natural_key(*parts: Column | str) -> Column:
    """Return the hex SHA-256 of the uppercased parts joined by ``|``, treating null as empty."""
    return sha2(upper(concat_ws("|", *map(or_empty, parts))), 256)


def contributor_key() -> Column:
    """Build the key for a cleaned donor. Excludes the middle initial, which filers often omit."""
    return natural_key(
        "contributor_last_name", "contributor_first_name", "contributor_postal_code"
    )


def event_key() -> Column:
    """Build the key for a cleaned electoral event."""
    return natural_key("electoral_event", col("fiscal_election_date").cast("string"))


def pack_key(key_col: str) -> Column:
    """Encode a string key column as binary, halving the shuffle size of a :func:`natural_key`.

    Other strings are stored in full, prefixed with padding that makes them longer than a digest.
    """
    is_digest = col(key_col).rlike(rf"\A[0-9a-f]{{{2 * _DIGEST_BYTES}}}\z")
    padded = concat(lit(bytes(_DIGEST_BYTES + 1)), col(key_col).cast("binary"))
    return when(is_digest, unhex(key_col)).otherwise(padded)


def unpack_key(key_col: str) -> Column:
    """Decode a column encoded by :func:`pack_key` back to the original string."""
    text = substr(key_col, lit(_DIGEST_BYTES + 2)).cast("string")
    return when(length(key_col) == _DIGEST_BYTES, lower(F.hex(key_col))).otherwise(text)


def row_fingerprint(columns: Sequence[str]) -> Column:
    """Return a 32-byte hash of the exact values of the string ``columns``.

    Lengths are hashed too, so null differs from empty and embedded delimiters cause no collisions.
    """
    quoted_names = [quoted(name) for name in columns]
    length_exprs = [
        f"string(coalesce(octet_length({name}), -1))" for name in quoted_names
    ]
    return expr(
        f"unhex(sha2(concat_ws('|', {', '.join(length_exprs + quoted_names)}), 256))"
    )

"""Expressions that repair mojibake: UTF-8 decoded as ISO-8859-1, so that é appears as Ã©."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace

from giftledger.functions.text import quoted

# Mojibake for é, è, ô, ê and ç after one incorrect decode.
MOJIBAKE_SEQUENCES = ("Ã©", "Ã¨", "Ã´", "Ãª", "Ã§")

# All encoding artifacts to detect: a stray lead byte, a garbled byte-order mark, garbled letters.
ARTIFACT_MARKERS = ("Â", "Ã¯Â»Â¿", *MOJIBAKE_SEQUENCES)

# Literal replacements for é, è and É, applied in order. They also fix values that cannot be
# re-decoded because a byte was lost or changed upstream.
MOJIBAKE_REPLACEMENTS = (
    ("Ã©", "é"),
    ("Ã¨", "è"),
    ("Ã‰", "É"),
    ("ÃÂ©", "é"),
    ("ÃÂ¨", "è"),
    ("ÃÂ‰", "É"),
)


def repair_mojibake(
    name: str, passes: int = 2, trigger: str = "Ã", keep_in_words: bool = False
) -> Column:
    """Repair mojibake in the column ``name``, remove every stray Â, and trim the result.

    A value is re-decoded up to ``passes`` times while it contains the letter ``trigger``. Values
    that cannot be mojibake, such as JOÃO, are left unchanged.

    The passes run in a SQL ``aggregate`` that is only evaluated for garbled values. Unrolling them
    for a dozen columns would generate a method too large to JIT-compile, halving throughput.

    Args:
        keep_in_words: Whether to preserve an Â that precedes a letter, as in CHÂTEAU.
    """
    if not trigger.isalpha():
        raise ValueError(f"the trigger must be a letter, not {trigger!r}")
    column_sql = quoted(name)
    decoded_sql = rf"""
        if(contains({column_sql}, '{trigger}'),
           aggregate(array_repeat(0, {passes:d}), {column_sql}, (text, _) ->
               if(contains(text, '{trigger}') AND text NOT RLIKE r'[^\x00-\xFF]',
                  coalesce(try_validate_utf8(string(encode(text, 'ISO-8859-1'))), text),
                  text)),
           {column_sql})"""
    if keep_in_words:
        return expr(rf"trim(regexp_replace({decoded_sql}, r'Â(?!\p{{L}})', ''))")
    return expr(f"trim(replace({decoded_sql}, 'Â', ''))")


def strip_byte_order_mark(text: Column | str) -> Column:
    """Remove one leading byte-order mark, whether intact or decoded as ISO-8859-1."""
    return regexp_replace(text, "^(ï»¿|\N{BYTE ORDER MARK})", "")

"""Exact decimal arithmetic. Results are rounded once, with ties away from zero (HALF_UP)."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    floor,
    greatest,
    lit,
    raise_error,
    try_divide,
    when,
)

from giftledger.schemas import MONEY, PERCENT

# Spark reduces a quotient's scale as operand precision grows. This precision leaves enough scale
# to avoid double-rounding errors when the result is rounded to two decimal places.
_DIVIDEND_TYPE = "decimal(20,2)"


def as_money(amount: Column) -> Column:
    """Cast the amount to ``MONEY``. Overflow fails the job, even with ANSI mode disabled."""
    overflow_error = raise_error(f"an amount does not fit {MONEY}; widen schemas.MONEY")
    return coalesce(amount.try_cast(MONEY), when(amount.isNotNull(), overflow_error))


def money_sum(amount_sql: str) -> Column:
    """Sum a SQL expression, returning null if all of its values are null."""
    return as_money(expr(f"sum({amount_sql})"))


def money_mean(total_sql: str, count_sql: str) -> Column:
    """Divide two SQL expressions and round to the cent, returning null if the count is 0."""
    return expr(
        f"CAST(try_divide(CAST({total_sql} AS {_DIVIDEND_TYPE}), {count_sql}) AS {MONEY})"
    )


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if undefined or out of range."""
    return try_divide((part * 100).cast(_DIVIDEND_TYPE), total).try_cast(PERCENT)


def excess(total: Column, limit: Decimal) -> Column:
    """Return the amount by which ``total`` exceeds ``limit``, or 0 if it does not or is null."""
    return as_money(greatest(total - lit(limit), lit(0)))


def bucket_start(amount: Column, width: int) -> Column:
    """Round the amount down to the nearest multiple of ``width``."""
    return floor(amount / width).cast("bigint") * width

"""Measures shared by aggregates and reports, defined over ``Star.giving``."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from giftledger.functions.money import money_mean, money_sum
from giftledger.schemas import DONOR_KEY, PARTY


def total_monetary(alias: str = "total_monetary") -> Column:
    """Sum monetary contributions, net of refunds."""
    return money_sum("monetary_amount").alias(alias)


def total_non_monetary(alias: str = "total_non_monetary") -> Column:
    """Sum the value of non-monetary contributions (goods and services)."""
    return money_sum("non_monetary_amount").alias(alias)


def total_amount(alias: str = "total_amount") -> Column:
    """Sum monetary and non-monetary contributions."""
    return money_sum("total_amount").alias(alias)


def contribution_count(alias: str = "contribution_count") -> Column:
    """Count contributions."""
    return expr("coalesce(sum(gift_count), 0)").alias(alias)


def unique_contributors(alias: str = "unique_contributors") -> Column:
    """Return the exact count of distinct donors."""
    return expr(f"count(DISTINCT {DONOR_KEY})").alias(alias)


def avg_contribution(alias: str = "avg_contribution") -> Column:
    """Return the mean monetary amount per contribution, ignoring null amounts."""
    return money_mean("sum(monetary_amount)", "sum(monetary_count)").alias(alias)


def distinct_parties(alias: str = "parties") -> Column:
    """Collect distinct non-null parties into a sorted array, bounded by the number of parties."""
    return expr(f"sort_array(collect_set({PARTY}))").alias(alias)


def count_distinct_with_null(column: str) -> Column:
    """Count the distinct values of any column, counting null as a value."""
    return expr(f"count(DISTINCT {column}) + int(count({column}) < count(*))")

"""Skew-aware joins and window operators that avoid sending a large group to a single task.

A standard join or window sends all rows for a key to one task. Filings have hot keys that account
for a large share of all rows, such as a missing donor name, an empty address or an election year.

These operators inspect the data to choose a plan, so calling one can trigger a Spark job.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from giftledger.operators.relational import is_broadcastable, null_safe_join
from giftledger.sources.scratch import materialize

# A key is hot if its count in the sample reaches the threshold.
SAMPLE_FRACTION = 0.01
HOT_KEY_SAMPLE_THRESHOLD = 20

# Maximum number of hot keys handled separately. With a limit of N, each remaining key has at most
# about 1/N of the rows and takes the standard path. Joins need a lower limit because Spark can
# split skewed join partitions itself.
MAX_HOT_JOIN_KEYS = 100
MAX_HOT_GROUPS = 2000

SALT_BUCKETS = 1024

_SALT = "_salt"
_SLICE = "_slice"
_SLICE_OFFSET = "_carried"


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str], limit: int) -> Column:
    """Build a predicate that matches up to ``limit`` of the hottest values of ``keys`` in ``df``.

    It is based on a sample, so use it only to route rows; results must not depend on it.
    """
    hash_sql = f"xxhash64({', '.join(f'string({key})' for key in keys)})"
    sample = (
        df.select(*keys)
        .sample(SAMPLE_FRACTION, seed=0)
        .selectExpr(f"{hash_sql} AS key")
    )
    frequent_keys = (
        sample.groupBy("key").count().filter(f"count >= {HOT_KEY_SAMPLE_THRESHOLD}")
    )
    hot_hashes = [
        f"{row.key}L" for row in frequent_keys.orderBy(desc("count")).take(limit)
    ]
    return expr(f"{hash_sql} IN ({', '.join(hot_hashes)})" if hot_hashes else "false")


def skewed_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, which may be skewed on ``keys``, to ``table`` using null-safe equality.

    A small table is broadcast. Otherwise, hot keys are salted with a hash of ``spread_by``, and
    only the table rows for those keys are replicated across the salt buckets.
    """
    if is_broadcastable(table):
        return null_safe_join(df, table.hint("broadcast"), keys, how)
    is_hot = build_hot_key_predicate(df, keys, MAX_HOT_JOIN_KEYS)
    salt = expr(f"int(pmod(xxhash64({spread_by}), {SALT_BUCKETS}))")
    salted = df.withColumn(_SALT, when(is_hot, salt).otherwise(0))
    all_salts = sequence(lit(0), when(is_hot, SALT_BUCKETS - 1).otherwise(0))
    replicated = table.withColumn(_SALT, explode(all_salts))
    return null_safe_join(salted, replicated, [*keys, _SALT], how).drop(_SALT)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add the group-level aggregates in ``totals`` to each row. Null keys also form groups.

    Regular groups use a window. Hot groups use partial aggregation to avoid shuffling their rows,
    and their totals, at most ``MAX_HOT_GROUPS`` rows, are joined back with a broadcast.
    """
    is_hot = build_hot_key_predicate(df, keys, MAX_HOT_GROUPS)
    group_window = Window.partitionBy(*keys)
    regular_rows = df.filter(~is_hot).withColumns(
        {name: total.over(group_window) for name, total in totals.items()}
    )
    hot_rows = df.filter(is_hot)
    hot_totals = hot_rows.groupBy(*keys).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return regular_rows.unionByName(
        null_safe_join(hot_rows, broadcast(hot_totals), keys)
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running total of ``value`` within each group, including the current row.

    Rows are range-partitioned by ``keys`` and ``order_by``, so a large group spans many partitions.
    Each partition computes a local running total, offset by the group's total in earlier ones.
    Range boundaries are sampled, so the partitioned rows are materialized to keep them stable.

    Args:
        order_by: Must define a total order within each group.
        value: A non-null numeric expression. Use ``F.lit(1)`` for row numbers.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        _SLICE, spark_partition_id()
    )
    materialized = materialize(partitioned, "running-total")

    offset_window = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        materialized.groupBy(*keys, _SLICE)
        .agg(F.sum(value).alias(_SLICE_OFFSET))
        .withColumn(_SLICE_OFFSET, F.sum(_SLICE_OFFSET).over(offset_window))
        .filter(col(_SLICE_OFFSET).isNotNull())
    )
    running_window = (
        Window.partitionBy(*keys, _SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # At most one offset per partition: only its first group can start in an earlier partition.
    return (
        null_safe_join(materialized, broadcast(offsets), [*keys, _SLICE], "left")
        .withColumn(
            output_col,
            F.sum(value).over(running_window) + coalesce(_SLICE_OFFSET, lit(0)),
        )
        .drop(_SLICE, _SLICE_OFFSET)
    )

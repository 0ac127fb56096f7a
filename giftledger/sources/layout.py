"""Cluster rows before writing so that filters on the clustering keys can skip most files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

SALT_BUCKETS = 16


def by_range(rows: DataFrame, key: str, spread_by: Column | str) -> DataFrame:
    """Range-partition and sort by ``key`` so file ranges overlap only at boundary values.

    ``spread_by`` should have high cardinality. It lets a hot key span multiple files instead of
    skewing a single task.
    """
    return rows.repartitionByRange(key, spread_by).sortWithinPartitions(key)


def rebalance_by_keys(
    rows: DataFrame, keys: Sequence[str], spread_by: str | None = None
) -> DataFrame:
    """Cluster rows by ``keys``, letting Spark split large partitions and coalesce small ones.

    ``spread_by`` salts the keys, so even groups too small to split are written by multiple tasks.
    """
    if spread_by is None:
        return rows.hint("rebalance", *keys).sortWithinPartitions(*keys)
    salted_df = rows.withColumn(
        "_piece", expr(f"pmod(xxhash64({spread_by}), {SALT_BUCKETS})")
    )
    return (
        salted_df.hint("rebalance", *keys, "_piece")
        .drop("_piece")
        .sortWithinPartitions(*keys)
    )

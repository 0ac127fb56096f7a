"""Relational helpers shared by the other operators."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    equal_null,
    expr,
    lit,
)
from pyspark.sql.types import StringType

from giftledger.session import settings

# Tables up to this on-disk size, in bytes, fit on any executor as a broadcast hash table.
BROADCAST_LIMIT = 16 * 2**20

# On-disk sizes. The upper bound is about 400,000 gifts in a zstd-compressed table.
MIN_PARTITION_BYTES = 2**20
MAX_PARTITION_BYTES = 16 * 2**20

# Maximum number of 64-bit words in a Bloom filter, which bounds its broadcast size.
BLOOM_WORDS = 2**21

# Lets AQE coalesce a cached plan's final shuffle partitions. Otherwise even a tiny cache keeps all.
_MERGE_CACHED_PARTITIONS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def estimate_table_bytes(table: DataFrame) -> int:
    """Return the larger of the table's total file size and Spark's size estimate.

    The estimate alone can be too low: it shrinks with every pruned column, however narrow.
    """
    plan = table._jdf.queryExecution().optimizedPlan()
    scans = plan.collectLeaves()
    sizes = [_estimate_plan_bytes(scans.apply(index)) for index in range(scans.size())]
    return max(sum(sizes), _estimate_plan_bytes(plan))


def _estimate_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def choose_partition_count(table: DataFrame) -> int:
    """Target one partition per core within the size bounds, up to the shuffle partition count."""
    spark = table.sparkSession
    size = estimate_table_bytes(table)
    parallelism = min(
        spark.sparkContext.defaultParallelism, size // MIN_PARTITION_BYTES + 1
    )
    # A single partition does not count as partitioned by any key, so joins would shuffle it again.
    num_partitions = max(2, parallelism, size // MAX_PARTITION_BYTES + 1)
    return min(num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the table is known to be within ``BROADCAST_LIMIT``."""
    return estimate_table_bytes(table) <= BROADCAST_LIMIT


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``table`` :func:`is_broadcastable`. Larger tables are shuffled."""
    return table.hint("broadcast") if is_broadcastable(table) else table


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a small result. Within the context, Spark reuses it for equivalent plans."""
    with ExitStack() as stack:
        with settings(rows.sparkSession, _MERGE_CACHED_PARTITIONS):
            stack.enter_context(cached(rows))
        rows.count()
        yield rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def string_columns(rows: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [equal_null(key, alias) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _build_bloom_filter(
    build_side: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column, Column]:
    """Return the broadcast Bloom filter, its word-index join condition and its bitmask test."""
    hash_sql = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"{hash_sql} & {BLOOM_WORDS - 1}")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int({hash_sql} >> {shift} & 63))" for shift in (32, 40, 48)
        )
    )
    bloom = build_side.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return (
        broadcast(bloom),
        word_index == col("_word"),
        col("_bits").bitwiseAND(mask) == mask,
    )


def bloom_semi_join(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose ``keys`` occur in ``build_side`` (null-safe), plus false positives.

    Probes a blocked Bloom filter, so ``rows`` is not shuffled. The false positive rate is about 1%
    at ten million keys and increases beyond that.
    """
    bloom, word_matches, bits_match = _build_bloom_filter(build_side, keys)
    return rows.join(bloom, word_matches & bits_match, "left_semi")


def split_by_bloom_filter(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches (see :func:`bloom_semi_join`) and definite misses."""
    bloom, word_matches, bits_match = _build_bloom_filter(build_side, keys)
    # Spark would push a semi or anti join below a computed key and recompute the key for each use.
    probed = rows.join(bloom, word_matches, "left")
    might_match = coalesce(bits_match, lit(False))
    return probed.filter(might_match).drop(*bloom.columns), probed.filter(
        ~might_match
    ).drop(*bloom.columns)


def upsert(existing: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``existing``, matching on ``keys`` with null-safe equality."""
    unchanged = null_safe_join(existing, updates.select(*keys), keys, "left_anti")
    return unchanged.unionByName(updates.select(*existing.columns))


def top_k(
    rows: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows by ``order_by``, ranked from 1. Each task emits at most ``k``."""
    top_rows = rows.orderBy(*order_by).limit(k)
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def top_k_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group by ``order_by``, ranked from 1.

    Spark limits each group to ``k`` rows per task before the shuffle, as long as ``k`` is
    within ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def enrich_top_k(
    top_rows: DataFrame, table: DataFrame, key: str, *columns: str
) -> DataFrame:
    """Add ``columns`` from a large ``table`` to a top-k result, without shuffling the table.

    The keys of ``top_rows`` are broadcast, so it must come from :func:`top_k` or
    :func:`top_k_per_group`, which bound its size.
    """
    matched = table.select(key, *columns).join(
        broadcast(top_rows.select(key)), key, "left_semi"
    )
    return top_rows.join(matched, key, "left")

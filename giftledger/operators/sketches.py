"""Approximate aggregates using fixed-size sketches. Only sketches are shuffled, not input rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    spark_partition_id,
)

from giftledger.functions import measures as m
from giftledger.functions.text import quoted
from giftledger.operators.aggregates import QUANTILE_ACCURACY
from giftledger.schemas import DONOR_KEY, ENTITY, PARTY, YEAR
from giftledger.star import Star

# A HyperLogLog sketch has 2**14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14

# Each scan task produces one sketch per group. These are first merged within this many buckets,
# so that no single task has to merge them all.
MERGE_BUCKETS = 256

PERCENTILES = (25, 50, 75, 90, 99)


def _sketch_sql(column: str) -> str:
    """Return SQL for an HLL sketch of non-null values, hashed because HLL skips empty strings."""
    value = quoted(column)
    return (
        f"hll_sketch_agg(if({value} IS NULL, NULL, xxhash64({value})), {SKETCH_BITS})"
    )


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("_lot", spark_partition_id() % MERGE_BUCKETS)


def unique_donors_by_year_range(star: Star) -> DataFrame:
    """Return each party's gift count and approximate distinct donors for every fiscal year range.

    Distinct counts are not additive across years, but sketches are mergeable, so one scan covers
    all ranges.
    """
    with_known_year = star.giving(PARTY, YEAR).filter(isnotnull(YEAR))
    yearly_sketches = (
        _with_merge_bucket(with_known_year.select(PARTY, YEAR, DONOR_KEY, "gift_count"))
        .groupBy(PARTY, YEAR, "_lot")
        .agg(
            m.contribution_count("gift_count"),
            expr(_sketch_sql(DONOR_KEY)).alias("donors"),
        )
        .groupBy(PARTY, col(YEAR).alias("to_year"))
        .agg(m.contribution_count(), hll_union_agg("donors").alias("donors"))
    )
    start_years = collect_list("to_year").over(
        Window.partitionBy(PARTY).orderBy("to_year")
    )
    range_window = Window.partitionBy(PARTY, "from_year").orderBy("to_year")
    return (
        yearly_sketches.withColumn("from_year", start_years)
        .withColumn("from_year", explode("from_year"))
        .select(
            PARTY,
            "from_year",
            "to_year",
            F.sum("contribution_count").over(range_window).alias("contribution_count"),
            hll_sketch_estimate(hll_union_agg("donors").over(range_window)).alias(
                "approx_donors"
            ),
        )
    )


def gift_quantiles(star: Star, percentiles: Sequence[int] = PERCENTILES) -> DataFrame:
    """Return approximate percentiles of the monetary amount per fiscal year and recipient type."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        star.gifts(YEAR, ENTITY)
        .filter(isnotnull("monetary_amount"))
        .groupBy(YEAR, ENTITY)
        .agg(
            count("*").alias("amount_count"),
            percentile_approx("monetary_amount", fractions, QUANTILE_ACCURACY).alias(
                "cuts"
            ),
        )
        .selectExpr(
            YEAR,
            ENTITY,
            "amount_count",
            *(
                f"cuts[{index}] AS p{percentile}"
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def column_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-null count and approximate distinct count of each of ``columns``."""
    agg_exprs = [
        expr(
            f"struct(count({quoted(name)}) AS filled, {_sketch_sql(name)} AS sketch)"
        ).alias(name)
        for name in columns
    ]
    partials = (
        _with_merge_bucket(df.selectExpr(*map(quoted, columns)))
        .groupBy("_lot")
        .agg(*agg_exprs)
    )
    # Union an aggregate over zero rows so every column gets an output row, even for an empty table.
    return (
        partials.drop("_lot")
        .union(df.limit(0).agg(*agg_exprs))
        .unpivot([], None, "column_name", "summary")
        .groupBy("column_name")
        .agg(
            F.sum("summary.filled").alias("non_null_count"),
            hll_sketch_estimate(hll_union_agg("summary.sketch")).alias(
                "approx_distinct"
            ),
        )
    )

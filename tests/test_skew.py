"""Test that skew-aware operators match standard results and spread hot keys across partitions."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, nullif, spark_partition_id

from giftledger.operators import relational, skew
from giftledger.session import settings
from giftledger.sources.scratch import materialize
from tests.support import to_multiset, collect_by_key, frame

NO_COALESCE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(relational, "BROADCAST_LIMIT", 0)
    with settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        yield


@pytest.fixture(scope="module")
def records():
    rng = random.Random(1)
    keys = ["hot"] * 100 + [None] + [f"k{index}" for index in range(99)]
    return [(row_id, rng.choice(keys), rng.randint(-5, 9)) for row_id in range(60_000)]


@pytest.fixture(scope="module")
def rows(spark, records):
    df = frame(spark, "id bigint, key string, value bigint", records)
    return materialize(df, "test").repartition(8, "id")


def largest_partition_share(df):
    partition_sizes = Counter(df.select(spark_partition_id()).toArrow()[0].to_pylist())
    return max(partition_sizes.values()) / partition_sizes.total()


def test_group_totals(rows, records):
    values_by_key = defaultdict(list)
    for _, key, value in records:
        values_by_key[key].append(value)
    aggregations = {"total": F.sum("value"), "least": F.min("value")}
    result_df = skew.with_group_totals(rows, ["key"], aggregations)
    assert to_multiset(result_df.select("key", *aggregations)) == {
        (key, sum(values), min(values)): len(values)
        for key, values in values_by_key.items()
    }
    assert largest_partition_share(result_df) < 0.2


def test_running_totals_accumulate_across_partitions(rows, records):
    running_totals, expected = Counter(), {}
    for row_id, key, value in reversed(records):
        running_totals[key] += value
        expected[row_id] = running_totals[key]
    result_df = skew.with_running_total(
        rows, ["key"], [desc("id")], col("value"), "running"
    )
    assert collect_by_key(result_df, "id", "running") == expected
    assert largest_partition_share(result_df) < 0.4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skewed_join(spark, rows, how):
    lookup_rows = [
        ("hot", 1),
        (None, 2),
        *((f"k{index}", index) for index in range(90)),
    ]
    lookup_df = frame(spark, "key string, extra int", lookup_rows)
    result_df = skew.skewed_join(rows, lookup_df, ["key"], "id", how)
    assert to_multiset(result_df) == to_multiset(
        relational.null_safe_join(rows, lookup_df, ["key"], how)
    )
    assert largest_partition_share(result_df) < 0.2


def test_hot_key_predicate_matches_only_frequent_keys(rows):
    assert set(
        to_multiset(
            rows.filter(skew.build_hot_key_predicate(rows, ["key"], 5)).select("key")
        )
    ) == {("hot",)}
    assert rows.filter(skew.build_hot_key_predicate(rows, ["id"], 5)).isEmpty()


def test_null_hot_key_is_spread_across_partitions(spark, rows):
    null_skewed_df = rows.withColumn("key", nullif("key", lit("hot")))
    group_sizes_df = skew.with_group_totals(
        null_skewed_df, ["key"], {"size": count("*")}
    )
    joined_df = skew.skewed_join(
        null_skewed_df, frame(spark, "key string", [(None,)]), ["key"], "id"
    )
    null_count = null_skewed_df.filter("key IS NULL").count()
    assert to_multiset(group_sizes_df.filter("key IS NULL").select("size")) == {
        (null_count,): null_count
    }
    assert joined_df.count() == null_count
    assert (
        max(largest_partition_share(group_sizes_df), largest_partition_share(joined_df))
        < 0.2
    )

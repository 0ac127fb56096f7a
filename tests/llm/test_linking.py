"""Tests that tile batches are bounded, tiles are never split, and hot keys scale linearly."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from giftledger.llm import linking
from tests.llm.support import brute_force_link_summary
from tests.support import to_multiset, frame


def test_batches_are_bounded_and_do_not_split_tiles():
    tile_ids = np.repeat(np.arange(403), [2] * 200 + [900, 3, 700] + [2] * 200)
    tile_rows = pa.table(
        {"low": tile_ids // 2, "high": tile_ids % 2, "size": np.ones_like(tile_ids)}
    )
    batches = list(linking.batch_tiles(iter(tile_rows.to_batches(77))))
    assert pa.concat_tables(batches) == tile_rows
    sizes_by_batch = [
        np.unique_counts(2 * b["low"].to_numpy() + b["high"].to_numpy())[1]
        for b in batches
    ]
    assert sum(map(len, sizes_by_batch)) == 403 and len(batches) < 12
    assert all(
        tile_sizes[:-1].sum() < linking.TILE_BATCH_ITEMS
        for tile_sizes in sizes_by_batch
    )


def test_duplicate_ids_are_counted_once(spark, folder):
    rows = [(1, "a")] * 50 + [
        (2, "a"),
        (3, "b"),
        (4, None),
        (4, None),
        (None, "c"),
        (None, "c"),
    ]
    copies = linking.Copies.fold(
        frame(spark, "id long, item string", rows), col("item"), folder
    )
    assert to_multiset(copies.originals) == {
        (1, "a", 2): 1,
        (3, "b", 1): 1,
        (4, None, 1): 1,
    }


def test_hot_key_components_avoid_all_pairs_comparison(spark, folder, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 16)
    # A large clique, a chain of single links attached to it, a separate pair and an isolated node.
    values = dict(enumerate([0] * 1500 + [10, 20, 30, 100, 105, 200]))
    items_df = frame(spark, "id long, item long", list(values.items()))
    items_df = items_df.selectExpr("*", "1 AS size", "1L AS copies")
    postings_df = items_df.selectExpr(
        "7L AS key", "id", "size", f"{len(values)}L AS crowd"
    )
    items_processed = spark.sparkContext.accumulator(0)

    def is_close(numbers, left, right):
        items_processed.add(len(numbers))
        return abs(numbers.to_numpy()[left, None] - numbers.to_numpy()[right]) <= 10

    components_df = linking.connect(
        items_df, postings_df, postings_df.drop("crowd"), is_close, folder
    )
    expected = brute_force_link_summary(values, lambda a, b: abs(a - b) <= 10)
    assert dict(components_df.collect()) == {
        key: root for key, (n_links, root) in expected.items() if n_links
    }
    # Evaluating every tile of the 95 blocks would process each item 95 times.
    assert 0 < items_processed.value < 10 * len(values)

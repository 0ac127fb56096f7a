"""Compute link counts and connected components from a similarity index without materializing pairs.

A near-duplicate cluster can contain a third of all rows, so its pairs must never be expanded into
rows. Exact duplicates are first collapsed into one canonical item. The canonical items are then
assigned to *blocks* of bounded size, with near-duplicates mostly in the same blocks, and probes are
joined to postings at block level. A pair of blocks with a matching key forms a *tile*, which
receives only the items involved in a match. Each tile is verified with one matrix product and
outputs a link count per item and a spanning forest.

Counting links requires every tile of a cluster, but finding components does not: :func:`connect`
first verifies a chain through each hot key's blocks, then skips candidates already connected by it.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    max_by,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from giftledger.llm.batches import ColumnBatch, map_partitions, lengths_to_offsets
from giftledger.llm.storage import materialize
from giftledger.operators.components import connected_components
from giftledger.operators.relational import broadcast_if_small
from giftledger.operators.skew import skewed_join

# Approximate limits on a block's item count and total item size.
BLOCK_ITEMS = 512
BLOCK_SIZE = 2**18

# A key is hot if its postings fill more than HOT_KEY_BLOCKS blocks. A chain covers at most about
# CHAIN_POSTINGS of its postings, which bounds the number of blocks a single task has to sort.
HOT_KEY_BLOCKS = 8
CHAIN_POSTINGS = 2**24

# Small tiles are verified in batches, up to about this many items or this total size.
TILE_BATCH_ITEMS = 128
TILE_BATCH_SIZE = 2**14

# An item's bit in its block's bitmask.
_ITEM_BIT_SQL = "shiftleft(1L, hash(id) & 63)"

_TILE_RESULT_SCHEMA = "id long, root long, links long"

# Takes items plus left and right index arrays, and returns a boolean matrix of the linked pairs.
Verifier = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Copies:
    """The result of exact deduplication of ``(id, item)`` rows.

    Attributes:
        members: One row per id, with ``original`` (the canonical id: the minimum id with the same
            item), ``copies`` (the number of ids in that group) and ``n_rows`` (rows with this id).
        originals: One row per canonical id, with ``id``, ``item`` and ``copies``.
    """

    members: DataFrame
    originals: DataFrame

    @classmethod
    def fold(cls, rows: DataFrame, content: Column, folder: str) -> "Copies":
        """Deduplicate rows by the string column ``content``. Null content is never a duplicate.

        If rows share an id, the content with the minimum digest represents that id. Rows with a
        null id collapse into one member, which has no canonical id.
        """
        digest = when(col("id").isNotNull(), unhex(sha2(content, 256)))
        digests = rows.select("id", digest.alias("digest")).groupBy("id")
        digests = digests.agg(
            F.min("digest").alias("digest"), count("*").alias("n_rows")
        )
        digests = materialize(digests, "digests", folder)
        groups = (
            digests.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(F.min("id").alias("original"), count("*").alias("copies"))
            .filter("copies > 1")
        )
        members = skewed_join(
            digests, materialize(groups, "groups", folder), ["digest"], "id", "left"
        )
        members = members.withColumn("original", coalesce("original", "id")).fillna(
            1, "copies"
        )
        duplicates = materialize(
            members.filter("copies > 1 OR n_rows > 1"), "repeated", folder
        )
        originals = (
            rows.filter("id IS NOT NULL")
            .join(broadcast_if_small(duplicates), "id", "left")
            .filter("original IS NULL OR id = original AND n_rows = 1")
            .selectExpr("id", "item", "coalesce(copies, 1) AS copies")
        )
        multi_row_ids = duplicates.filter("id = original AND n_rows > 1")
        if not multi_row_ids.isEmpty():
            canonical_rows = rows.join(broadcast_if_small(multi_row_ids), "id")
            canonical_rows = canonical_rows.filter(
                digest.eqNullSafe(col("digest"))
            ).select(*originals.columns)
            originals = originals.unionByName(canonical_rows.dropDuplicates(["id"]))
        return cls(members.drop("digest"), originals)

    def unfold(self, linked: DataFrame) -> DataFrame:
        """Join ``linked`` back to every member on its canonical id.

        Exact duplicates are linked to each other, so they count towards ``n_links`` if that column
        is present. A canonical id with no ``component_id`` in ``linked`` forms its own component.
        """
        by_original = linked.withColumnRenamed("id", "original")
        members = skewed_join(self.members, by_original, ["original"], "id", "left")
        if "n_links" in linked.columns:
            members = members.withColumn(
                "n_links", expr("coalesce(n_links, 0) + copies - 1")
            )
        return members.withColumn("component_id", coalesce("component_id", "original"))


def _assign_blocks(postings: DataFrame, probes: DataFrame, folder: str) -> DataFrame:
    """Assign each entry a ``block``, flagging postings (``posted``) and hot keys (``crowded``).

    Near-duplicates share hot keys, so an item's blocking key is its most frequent posting key.
    """
    block_share = least(
        greatest(col("size") / BLOCK_SIZE, lit(1 / BLOCK_ITEMS)), lit(1.0)
    )
    salt = coalesce(pmod(xxhash64("id"), ceil(col("anchor.crowd") * block_share)), "id")
    entries = (
        postings.unionByName(probes, allowMissingColumns=True)
        .withColumn(
            "anchor", F.max(struct("crowd", "key")).over(Window.partitionBy("id"))
        )
        .withColumn("block", xxhash64("anchor.key", salt))
        .withColumn("posted", isnotnull("crowd"))
        .withColumn("crowded", col("crowd") * block_share > HOT_KEY_BLOCKS)
    )
    return materialize(entries.drop("anchor", "size"), "blocks", folder)


def _aggregate_block_masks(entries: DataFrame, alias: str) -> DataFrame:
    """Aggregate entries by key and block into a struct named ``alias`` with the items' bitmask."""
    block_stats = expr(
        f"struct(block, bit_or({_ITEM_BIT_SQL}) AS mask, min(id) AS first, max(id) AS last)"
    )
    return entries.groupBy("key", "block").agg(block_stats.alias(alias)).drop("block")


def _find_block_pairs(
    probe_entries: DataFrame, posting_entries: DataFrame
) -> DataFrame:
    """Return the block pairs where a probe in block ``a`` matches a posting in block ``b``."""
    probes = probe_entries.filter("NOT posted")
    postings = posting_entries.filter("posted")
    block_pairs = _aggregate_block_masks(probes, "a").join(
        _aggregate_block_masks(postings, "b"), "key"
    )
    return block_pairs.filter("least(a.first, b.first) < greatest(a.last, b.last)")


def _chain_hot_key_blocks(hot_postings: DataFrame) -> DataFrame:
    """Pair each block ``a`` of a hot key with the next block ``b``, or with itself if it is last."""
    salt = pmod(xxhash64("key", "block"), ceil(col("crowd") / CHAIN_POSTINGS))
    blocks = _aggregate_block_masks(
        hot_postings.withColumn("key", xxhash64("key", salt)), "a"
    )
    next_block = lead("a").over(Window.partitionBy("key").orderBy("a.block"))
    return blocks.withColumn("b", coalesce(next_block, "a"))


def _assign_tiles(block_pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Assign the items of each ``block`` to tiles, keyed by the block pair ``(low, high)``."""
    tile_masks = (
        block_pairs.selectExpr(
            "least(a.block, b.block) AS low",
            "greatest(a.block, b.block) AS high",
            "inline(array(a, b))",
        )
        .groupBy("low", "high", "block")
        .agg(bit_or("mask").alias("mask"))
    )
    members = entries.select("id", "block").distinct()
    return (
        members.join(tile_masks, "block")
        .filter(f"mask & {_ITEM_BIT_SQL} <> 0")
        .drop("mask")
    )


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node of a small graph with the minimum node in its connected component."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _is_tile_start(tile_rows: pa.Table) -> np.ndarray:
    """Return a boolean mask marking the first row of each tile."""
    low = tile_rows["low"].to_numpy()
    high = tile_rows["high"].to_numpy()
    return np.append(True, (low[1:] != low[:-1]) | (high[1:] != high[:-1]))


def batch_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch tile-sorted rows without splitting tiles. Only a batch's last tile can be large."""
    remainder = []
    for batch in filter(len, batches):
        tile_rows = pa.Table.from_batches([*remainder, batch])
        starts = np.flatnonzero(_is_tile_start(tile_rows))
        cumulative_size = lengths_to_offsets(
            np.maximum(
                tile_rows["size"].to_numpy(), TILE_BATCH_SIZE // TILE_BATCH_ITEMS
            )
        )
        boundaries = starts[
            np.diff(cumulative_size[starts] // TILE_BATCH_SIZE, prepend=-1) > 0
        ].tolist()
        yield from (tile_rows[start:end] for start, end in pairwise(boundaries))
        remainder = tile_rows[boundaries[-1] :].to_batches()
    if remainder:
        yield pa.Table.from_batches(remainder)


def _verify_tile_batch(batch: pa.Table, verifier: Verifier) -> ColumnBatch:
    """Verify a batch of tiles and return each linked item's root and link count.

    Each item belongs to one block, so each pair belongs to one tile and is counted once.
    """
    ids, copies, block, low, high = (
        batch[name].to_numpy() for name in ("id", "copies", "block", "low", "high")
    )
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    row, column = np.nonzero(verifier(batch["item"].combine_chunks(), left, right))
    left = left[row]
    right = right[column]
    tile = np.cumsum(_is_tile_start(batch))
    is_valid_pair = (tile[left] == tile[right]) & ((low != high)[left] | (left < right))
    left = left[is_valid_pair]
    right = right[is_valid_pair]

    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    roots = label_components(len(ids), left, right)
    has_links = link_counts > 0
    return {
        "id": ids[has_links],
        "root": ids[roots[has_links]],
        "links": link_counts[has_links],
    }


def _verify_tiles(
    tile_assignments: DataFrame, items: DataFrame, verifier: Verifier
) -> DataFrame:
    """Return one row per tile and linked item, with its ``links`` count and tile-local ``root``."""
    tile_rows = tile_assignments.join(
        items.select("id", "item", "size", "copies"), "id"
    )
    return map_partitions(
        tile_rows.repartition("low", "high").sortWithinPartitions("low", "high", "id"),
        lambda batches: (
            _verify_tile_batch(batch, verifier) for batch in batch_tiles(batches)
        ),
        _TILE_RESULT_SCHEMA,
    )


def _connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Return ``id``, ``component_id`` and ``n_members`` per node of the ``(id, root)`` edges."""
    labels = connected_components(edges.selectExpr("id AS a", "root AS b"), folder)
    component_stats = labels.groupBy("label").agg(
        F.min("node").alias("component_id"), count("*").alias("n_members")
    )
    nodes = skewed_join(labels, component_stats, ["label"], "node")
    return nodes.selectExpr("node AS id", "component_id", "n_members")


def link(
    items: DataFrame,
    postings: DataFrame,
    probes: DataFrame,
    verifier: Verifier,
    folder: str,
) -> DataFrame:
    """Return ``id``, ``n_links`` and ``component_id`` for every item linked to another.

    Every pair where one item's probe key matches the other's posting key is verified. A component's
    id is its minimum item id, and each link is weighted by the other item's ``copies``.

    Args:
        items: One row per id, with ``id``, ``item``, ``size`` and ``copies``.
        postings: Inverted index with ``key``, ``id``, ``size`` and ``crowd`` (posting list length).
        probes: Index lookups with ``key``, ``id`` and ``size``.
        folder: Scratch directory. The returned DataFrame reads from it.
    """
    entries = _assign_blocks(postings, probes, folder)
    tile_assignments = _assign_tiles(_find_block_pairs(entries, entries), entries)
    tile_results = materialize(
        _verify_tiles(tile_assignments, items, verifier), "tiles", folder
    )
    components = _connected_components(tile_results, f"{folder}/forest").drop(
        "n_members"
    )
    return (
        tile_results.groupBy("id")
        .agg(F.sum("links").alias("n_links"))
        .join(components, "id")
    )


def _find_unresolved_block_pairs(
    entries: DataFrame, known_components: DataFrame, folder: str
) -> DataFrame:
    """Return block pairs, skipping matches within each hot key's largest known component."""
    labelled = entries.join(broadcast_if_small(known_components), "id", "left")
    largest_by_key = (
        labelled.filter("crowded AND component_id IS NOT NULL")
        .groupBy("key")
        .agg(max_by("component_id", "n_members").alias("largest"))
    )
    flagged = skewed_join(
        labelled, materialize(largest_by_key, "largest", folder), ["key"], "id", "left"
    )
    is_resolved = expr("coalesce(component_id = largest, false) AS settled")
    flagged = materialize(
        flagged.select("key", "id", "block", "posted", is_resolved), "marked", folder
    )
    resolved = flagged.filter("settled")
    unresolved = flagged.filter("NOT settled")
    return _find_block_pairs(unresolved, flagged).unionByName(
        _find_block_pairs(resolved, unresolved)
    )


def connect(
    items: DataFrame,
    postings: DataFrame,
    probes: DataFrame,
    verifier: Verifier,
    folder: str,
) -> DataFrame:
    """Return the same ``id`` and ``component_id`` as :func:`link`, without counting links.

    A candidate pair is skipped only if verified links already connect its items. The number of
    tiles for a near-duplicate cluster therefore grows linearly with its size, not quadratically.
    """
    entries = _assign_blocks(postings, probes, folder)

    def build_forest(block_pairs: DataFrame) -> DataFrame:
        return _verify_tiles(
            _assign_tiles(block_pairs, entries), items, verifier
        ).select("id", "root")

    hot_postings = entries.filter("crowded")
    if hot_postings.isEmpty():
        edges = build_forest(_find_block_pairs(entries, entries))
    else:
        known_components = materialize(
            _connected_components(
                build_forest(_chain_hot_key_blocks(hot_postings)), f"{folder}/chains"
            ),
            "known",
            folder,
        )
        edges = build_forest(
            _find_unresolved_block_pairs(entries, known_components, folder)
        )
        edges = edges.unionByName(
            known_components.selectExpr("id", "component_id AS root")
        )
    return _connected_components(edges, f"{folder}/forest").drop("n_members")

"""Exact Jaccard similarity self-join on word shingles, using partition-based filtering.

Based on Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity
joins" (VLDB 2015). Similar sets differ in at most H shingles, where H depends on their sizes.
Within a size band, all shingles are hash-partitioned into the same m > H segments. Probing with a
set's subset in one segment finds all sets that match it there, so every other set differs by at
least one shingle. Also probing subsets that are one deletion apart raises that bound to two. Any
H + 1 such probe steps therefore find every similar set, and each set uses the steps with the
shortest posting lists. This avoids the hot keys caused by passages that many documents share.

Most documents have H + 1 subsets that occur in no other document. They are pruned using subset
counts alone, and deletion neighbourhoods are built only for the remaining candidates.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    expr,
    when,
)

from giftledger.llm.batches import (
    ColumnBatch,
    map_batches,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
)
from giftledger.llm.linking import Copies, connect, link
from giftledger.llm.storage import materialize, exclude_documents
from giftledger.llm.words import Words
from giftledger.operators.relational import broadcast_if_small
from giftledger.sources.scratch import temporary_folder

# Maximum set size per band. Wider bands need more segments; narrower bands need more probes.
BAND_UPPER_BOUNDS = np.unique((1.5 ** np.arange(56)).astype(np.int64))

# The lowest bits of a signature store its band.
BAND_MASK = 63

# Shingles per matrix product. Bounds the memory used per tile.
PRODUCT_WIDTH = 4096

_PLACEMENTS_SCHEMA = (
    "id long, size int, band int, home boolean, segments int, steps int, private int"
)
_SUBSETS_SCHEMA = "id long, signature long"
_NEIGHBOURHOODS_SCHEMA = (
    "id long, signature long, segment int, deleted boolean, home boolean"
)


@dataclass(frozen=True)
class Similarity:
    """Matches sets of ``width``-word shingles with a Jaccard similarity of at least ``threshold``."""

    width: int
    threshold: Fraction

    def max_difference(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between similar sets of the given sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )

    def partner_sizes(self, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum size of a set that can match a set of ``size``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-size * numerator // denominator), size * denominator // numerator

    def linked(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a boolean match matrix of ``left`` by ``right`` texts, using exact shingles."""
        shingles, sizes = Words.split(pc.ascii_lower(texts)).numbered_shingles(
            self.width
        )
        is_shared = np.bincount(shingles) > 1
        rows = lengths_to_parent_indices(sizes)[is_shared[shingles]]
        columns = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]
        overlap = np.zeros((len(left), len(right)), np.int64)
        n_shared = int(is_shared.sum())
        for start in range(0, n_shared, PRODUCT_WIDTH):
            in_chunk = (columns >= start) & (columns < start + PRODUCT_WIDTH)
            incidence = np.zeros(
                (len(sizes), min(PRODUCT_WIDTH, n_shared - start)), np.float32
            )
            incidence[rows[in_chunk], columns[in_chunk] - start] = 1
            overlap += (incidence[left] @ incidence[right].T).astype(np.int64)
        numerator, denominator = self.threshold.as_integer_ratio()
        return denominator * overlap >= numerator * (
            sizes[left, None] + sizes[right] - overlap
        )


class _PartitionedSets:
    """A batch of shingle sets, partitioned by size band and segment.

    Each set is placed in its own (``home``) band and in every lower band that could hold a match.
    """

    def __init__(self, batch: pa.RecordBatch, similarity: Similarity):
        self.similarity = similarity
        words = Words.split(pc.ascii_lower(batch["item"]))
        self.shingles, sizes = words.hashed_shingles(similarity.width)
        home_band = BAND_UPPER_BOUNDS.searchsorted(sizes)
        min_band = BAND_UPPER_BOUNDS.searchsorted(similarity.partner_sizes(sizes)[0])
        set_idx = lengths_to_parent_indices(home_band - min_band + 1)

        self.band = concat_ranges(min_band, home_band - min_band + 1)
        self.home = self.band == home_band[set_idx]
        self.id = batch["id"].to_numpy()[set_idx]
        self.size = sizes[set_idx]
        self.start = lengths_to_offsets(sizes)[set_idx]
        max_size = BAND_UPPER_BOUNDS[self.band]
        min_segments = (
            similarity.max_difference(max_size, similarity.partner_sizes(max_size)[1])
            + 1
        )
        # Extra segments let a set skip its empty and high-frequency subsets.
        self.segments = min_segments + min_segments // 10 + 3

    def placements(self) -> ColumnBatch:
        """Return one row per set and band.

        ``steps`` is the number of probe steps required, and ``private`` is the number of unique
        subsets needed to rule out a match.
        """
        capped_size = np.minimum(self.size, BAND_UPPER_BOUNDS[self.band])
        max_partner_size = np.where(
            self.home, self.similarity.partner_sizes(self.size)[1], capped_size
        )
        return {
            "id": self.id,
            "size": self.size,
            "band": self.band,
            "home": self.home,
            "segments": self.segments,
            "steps": self.similarity.max_difference(self.size, capped_size) + 1,
            "private": self.similarity.max_difference(self.size, max_partner_size) + 1,
        }

    @cached_property
    def _subsets(self) -> tuple[np.ndarray, ...]:
        """Placement index, segment and hash per subset, then subset index and hash per shingle.

        A subset's hash is a sum over its shingle hashes, so deleting a shingle is a subtraction.
        """
        placement_idx = lengths_to_parent_indices(self.segments)
        segment = concat_ranges(np.zeros_like(self.segments), self.segments)
        hashes = mix64(
            (segment * (BAND_MASK + 1) + self.band[placement_idx] + 1).astype(np.uint64)
        )
        shingles = self.shingles[concat_ranges(self.start, self.size)]
        high_bits = (shingles >> np.uint64(33)).astype(np.int64)
        subset_idx = high_bits * np.repeat(self.segments, self.size) >> 31
        subset_idx += np.repeat(lengths_to_offsets(self.segments)[:-1], self.size)
        np.add.at(hashes, subset_idx, shingles)
        return placement_idx, segment, hashes, subset_idx, shingles

    def _signatures(self, hashes: np.ndarray, placement_idx: np.ndarray) -> np.ndarray:
        return mix64(hashes).view(np.int64) & ~BAND_MASK | self.band[placement_idx]

    def subsets(self) -> ColumnBatch:
        """Return the signature of each segment's subset."""
        placement_idx, _, hashes, _, _ = self._subsets
        return {
            "id": self.id[placement_idx],
            "signature": self._signatures(hashes, placement_idx),
        }

    def neighbourhoods(self) -> ColumnBatch:
        """Return the signatures of each subset and its variants with one shingle ``deleted``."""
        placement_idx, segment, hashes, subset_idx, shingles = self._subsets
        source_idx = np.concatenate([np.arange(len(hashes)), subset_idx])
        placement_idx = placement_idx[source_idx]
        return {
            "id": self.id[placement_idx],
            "signature": self._signatures(
                np.append(hashes, hashes[subset_idx] - shingles), placement_idx
            ),
            "segment": segment[source_idx],
            "deleted": np.arange(len(source_idx)) >= len(hashes),
            "home": self.home[placement_idx],
        }


def _partition_sets(
    texts: DataFrame,
    similarity: Similarity,
    to_columns: Callable[[_PartitionedSets], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Build :class:`_PartitionedSets` for each batch of ``texts`` and apply ``to_columns``."""
    rows = texts.select("id", "item")
    return map_batches(
        rows,
        lambda batch: to_columns(_PartitionedSets(batch, similarity)),
        schema,
        2**21,
    )


def _find_candidate_sets(placements: DataFrame, subsets: DataFrame) -> DataFrame:
    """Return ``id`` and ``size`` of the sets with too few unique subsets to rule out a match."""
    unique_counts = (
        subsets.groupBy("signature")
        .agg(F.min("id").alias("id"), F.max("id").alias("last"))
        .filter("id = last")
        .groupBy("id", col("signature").bitwiseAND(BAND_MASK).cast("int").alias("band"))
        .agg(count("*").alias("found"))
    )
    with_counts = placements.filter("size > 0").join(
        unique_counts, ["id", "band"], "left"
    )
    return (
        with_counts.filter("coalesce(found, 0) < private")
        .select("id", "size")
        .distinct()
    )


def _filter_shared_entries(entries: DataFrame, folder: str) -> DataFrame:
    """Keep the entries that can match another, adding their signature's two posting list lengths.

    Only a set's home band is indexed. Two entries with the same signature match unless both are
    deletions. The lengths are materialized before the join so that Spark can split the skewed
    partition of a very common signature.
    """
    posting_counts = (
        entries.groupBy("signature")
        .agg(
            count("*").alias("n_entries"),
            bool_and("deleted").alias("only_deletions"),
            count_if(expr("home AND NOT deleted")).alias("n_subsets"),
            count_if(expr("home AND deleted")).alias("n_deletions"),
        )
        .filter("n_entries > 1 AND NOT only_deletions AND n_subsets + n_deletions > 0")
        .select("signature", "n_subsets", "n_deletions")
    )
    return materialize(
        entries.join(materialize(posting_counts, "lists", folder), "signature"),
        "entries",
        folder,
    )


def _build_postings(entries: DataFrame) -> DataFrame:
    return entries.filter("home").selectExpr(
        "xxhash64(signature, deleted) AS key",
        "id",
        "size",
        "if(deleted, n_deletions, n_subsets) AS crowd",
    )


def _select_cheapest_probes(entries: DataFrame) -> DataFrame:
    """Return the index probes for each set's lowest-cost steps.

    Each segment has two steps. The first probes the subset postings with the segment's subset. The
    second probes the deletion postings with that subset, and the subset postings with its
    deletions. A step's cost is the number of other sets' postings it would read, cumulative within
    the segment. The most expensive steps are dropped.
    """
    lookups = entries.selectExpr(
        "*",
        """inline(if(deleted,
            array(struct(2 AS step, false AS among_deletions, n_subsets AS cost)),
            array(struct(1 AS step, false AS among_deletions, n_subsets - int(home) AS cost),
                  struct(2 AS step, true AS among_deletions, n_deletions AS cost))))""",
    )
    cumulative_window = Window.partitionBy("id", "band", "segment").orderBy("step")
    rank_window = Window.partitionBy("id", "band").orderBy(
        desc("total"), "segment", desc("step")
    )
    return (
        lookups.withColumn("total", F.sum("cost").over(cumulative_window))
        .filter("total > 0")
        .withColumn("place", dense_rank().over(rank_window))
        .filter("place > 2 * segments - steps AND cost > 0")
        .selectExpr("xxhash64(signature, among_deletions) AS key", "id", "size")
    )


def find_similar_documents(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, count_links: bool = True
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``width``
    words forms one shingle; a null or blank text has no shingles and is never linked. Rows with the
    same ``doc_id`` count as one document, represented by one of their texts. Rows with a null id
    collapse into one output row with no shingles and no component. Other columns are ignored.

    Args:
        count_links: Whether to return ``n_links``. This requires comparing all pairs in a cluster
            of distinct near-duplicates. It does not affect the components.

    Returns:
        One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its
        connected component), ``n_links`` (directly linked documents, including exact duplicates)
        and ``n_rows``.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("threshold must be in (0, 1] and width at least 1")
    similarity = Similarity(width, Fraction(threshold).limit_denominator(10**6))
    rows = docs.select(
        col("doc_id").cast("long").alias("id"), col("text").alias("item")
    )
    non_blank_text = when(col("item").rlike(r"[^\x20\x09-\x0D]"), col("item"))

    with temporary_folder(docs.sparkSession, "jaccard") as folder:
        copies = Copies.fold(rows, non_blank_text, folder)
        placements = _partition_sets(
            copies.originals,
            similarity,
            _PartitionedSets.placements,
            _PLACEMENTS_SCHEMA,
        )
        placements = materialize(placements.distinct(), "placements", folder)
        subsets = _partition_sets(
            copies.originals, similarity, _PartitionedSets.subsets, _SUBSETS_SCHEMA
        )
        candidates = materialize(
            _find_candidate_sets(placements, subsets), "contested", folder
        )
        texts = materialize(
            copies.originals.join(broadcast_if_small(candidates), "id"), "texts", folder
        )

        entries = _partition_sets(
            texts, similarity, _PartitionedSets.neighbourhoods, _NEIGHBOURHOODS_SCHEMA
        )
        entries = (
            _filter_shared_entries(entries, folder)
            .withColumn("band", col("signature").bitwiseAND(BAND_MASK).cast("int"))
            .join(placements.drop("home", "private").hint("merge"), ["id", "band"])
        )
        linked = (link if count_links else connect)(
            texts,
            _build_postings(entries),
            _select_cheapest_probes(entries),
            similarity.linked,
            folder,
        )
        sizes = placements.filter("home").select("id", "size")
        members = copies.unfold(
            materialize(sizes.join(linked, "id", "left"), "linked", folder)
        )
        result = members.selectExpr(
            "id AS doc_id",
            "bigint(coalesce(size, 0)) AS n_shingles",
            "component_id",
            *(["n_links"] if count_links else []),
            "n_rows",
        )
        return materialize(result, "similar-documents")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the minimum id per component and all its columns.

    Rows with the same id are reduced to one. Rows with a null id cannot be linked and are all kept.
    """
    components = find_similar_documents(docs, width, threshold, count_links=False)
    components = components.filter("doc_id IS NOT NULL")
    single_row_docs = exclude_documents(
        docs, components.filter("doc_id <> component_id OR n_rows > 1")
    )
    duplicate_ids = components.filter("doc_id = component_id AND n_rows > 1").select(
        "doc_id"
    )
    deduplicated = docs.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])
    return single_row_docs.unionByName(deduplicated)

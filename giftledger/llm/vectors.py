"""Find near-duplicate embeddings with Euclidean locality-sensitive hashing (LSH).

Based on Datar, Immorlica, Indyk and Mirrokni, "Locality-sensitive hashing scheme based on p-stable
distributions" (2004). Unit vectors with cosine similarity c are sqrt(2 - 2c) apart, and their
separation under a Gaussian projection scales with that distance. Each table's bucket key combines
several projections, randomly offset and quantized to a fixed bin width. Only bucket keys are
shuffled per table; a vector is sent only to the blocks where it has a candidate match, and exact
cosine similarities are computed there.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, size, when

from giftledger.llm.batches import ColumnBatch, map_batches, mix64
from giftledger.llm.linking import Copies, link
from giftledger.llm.storage import materialize
from giftledger.sources.scratch import temporary_folder

# Bin width as a multiple of the maximum distance between linked vectors.
RELATIVE_WIDTH = 4.0

# Limit on the expected number of unrelated vectors sharing a vector's bucket in one table.
FALSE_POSITIVES_PER_BUCKET = 0.02


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that one projection maps two points ``distance`` apart to one bin."""
    ratio = width / distance
    tail = (1 - math.exp(-(ratio**2) / 2)) * math.sqrt(2 / math.pi) / ratio
    return math.erf(ratio / math.sqrt(2)) - tail


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack same-size vectors as rows, scaling each by a power of two so squares can't overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class HashTables:
    """``tables`` LSH tables, each using ``projections`` Gaussian projections with bin ``width``."""

    tables: int
    projections: int
    width: float
    seed: int = 0

    @classmethod
    def sized_for(cls, n_vectors: int, threshold: float, recall: float) -> "HashTables":
        """Choose enough projections to limit false positives, and enough tables for ``recall``."""
        distance = max(math.sqrt(2 - 2 * threshold), 1e-3)
        width = RELATIVE_WIDTH * distance
        false_collision_prob = collision_probability(math.sqrt(2), width)
        n_projections = math.ceil(
            math.log(
                FALSE_POSITIVES_PER_BUCKET / max(n_vectors, 1), false_collision_prob
            )
        )
        table_recall = collision_probability(distance, width) ** n_projections
        return cls(
            math.ceil(math.log1p(-recall) / math.log1p(-table_recall)),
            n_projections,
            width,
        )

    def buckets(self, batch: pa.RecordBatch) -> ColumnBatch:
        """Compute each vector's bucket ``key`` in every table."""
        dims = batch["size"].to_numpy()
        keys = np.zeros((len(dims), self.tables), np.uint64)
        shape = self.tables, self.projections
        for dim in np.unique(dims).tolist():
            rng = np.random.default_rng([self.seed, dim])
            vectors = _to_scaled_matrix(batch["item"].filter(dims == dim))
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            projected = (
                np.tensordot(vectors, rng.standard_normal((dim, *shape)), 1)
                / self.width
            )
            bins = (
                np.floor(projected + rng.random(shape)).astype(np.int64).view(np.uint64)
            )
            multipliers = rng.integers(2**64, size=shape, dtype=np.uint64)
            table_salts = rng.integers(2**64, size=self.tables, dtype=np.uint64)
            keys[dims == dim] = mix64((bins * multipliers).sum(axis=2) + table_salts)
        return {
            "key": keys.view(np.int64).ravel(),
            "id": np.repeat(batch["id"].to_numpy(), self.tables),
            "size": np.repeat(dims, self.tables),
        }


def _cosine_similarities(
    vectors: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the ``left`` by ``right`` cosine similarity matrix, with -1 where dimensions differ."""
    dims = vectors.value_lengths().to_numpy()
    similarities = np.full((len(left), len(right)), -1.0)
    for dim in np.intersect1d(dims[left], dims[right]):
        row_mask = dims[left] == dim
        col_mask = dims[right] == dim
        a = _to_scaled_matrix(vectors.take(left[row_mask]))
        b = _to_scaled_matrix(vectors.take(right[col_mask]))
        norms = np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
        similarities[np.ix_(row_mask, col_mask)] = a @ b.T / norms
    return similarities


def find_similar_vectors(
    embeddings_df: DataFrame, threshold: float = 0.95, recall: float = 0.99
) -> DataFrame:
    """Link embeddings (``vec_id``, ``embedding``) by double-precision cosine similarity.

    Pairs below ``threshold`` are never linked. A pair exactly at the threshold is found with
    probability ``recall``, more similar pairs with higher probability, and identical vectors always.
    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked,
    nor are vectors of different dimensions. Rows are deduplicated by id. Rows with a null id
    collapse into one output row, which has a null component and is kept. Other columns are ignored.

    Returns:
        One row per vector: ``vec_id``, ``n_links`` (number of directly linked vectors),
        ``component_id`` (minimum id in its connected component) and ``kept`` (whether ``vec_id``
        equals ``component_id``).
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    is_valid = expr(
        "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
    )
    items_df = embeddings_df.select(
        col("vec_id").cast("long").alias("id"),
        when(is_valid, col("embedding")).alias("item"),
    )

    def is_similar(
        vectors: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return _cosine_similarities(vectors, left, right) >= threshold

    with temporary_folder(embeddings_df.sparkSession, "vectors") as scratch_dir:
        duplicate_groups = Copies.fold(
            items_df, col("item").cast("string"), scratch_dir
        )
        vectors_df = duplicate_groups.originals.filter("item IS NOT NULL").withColumn(
            "size", size("item")
        )
        lsh = HashTables.sized_for(embeddings_df.count(), threshold, recall)
        # Limit the batch size, as projections take the memory of thousands of elements per vector.
        batch_bytes = 2**28 // (lsh.tables * lsh.projections)
        entries_df = map_batches(
            vectors_df, lsh.buckets, "key long, id long, size int", batch_bytes
        )
        bucket_sizes_df = (
            entries_df.groupBy("key").agg(count("*").alias("crowd")).filter("crowd > 1")
        )
        # Materialize the counts before the join so Spark can split a skewed bucket's partition.
        collisions_df = materialize(
            entries_df.join(materialize(bucket_sizes_df, "crowds", scratch_dir), "key"),
            "entries",
            scratch_dir,
        )

        linked_df = link(
            vectors_df,
            collisions_df,
            collisions_df.drop("crowd"),
            is_similar,
            scratch_dir,
        )
        result_df = duplicate_groups.unfold(
            materialize(linked_df, "linked", scratch_dir)
        ).selectExpr(
            "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
        )
        return materialize(result_df, "similar-vectors")

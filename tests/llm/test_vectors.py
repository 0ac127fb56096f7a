"""Tests that locality-sensitive hashing links similar vectors with high recall and no false positives."""

import math

import numpy as np
import pyarrow as pa
import pytest

from giftledger.llm import linking, vectors
from tests.llm.support import brute_force_link_summary, with_conflicting_columns
from tests.support import collect_by_key, frame


def make_embeddings_df(spark, rows):
    df = frame(spark, "vec_id long, embedding array<double>", list(rows))
    return with_conflicting_columns(df.coalesce(3))


def make_pairs_with_cosine(cosine, n_pairs, seed):
    """Generate vectors with random norms, where rows 2i and 2i + 1 have the given cosine similarity."""
    rng = np.random.default_rng(seed)
    bases, _ = np.linalg.qr(rng.normal(size=(n_pairs, 48, 2)))
    pairs = bases @ np.array([[1, cosine], [0, math.sqrt(1 - cosine**2)]])
    return (pairs.transpose(0, 2, 1) * rng.uniform(0.1, 9, (n_pairs, 2, 1))).reshape(
        -1, 48
    )


def test_collision_probability_matches_observed_rate():
    embeddings = make_pairs_with_cosine(0.95, 2000, 0)
    batch = pa.record_batch(
        {"id": range(4000), "item": embeddings.tolist(), "size": [48] * 4000}
    )
    bucket_keys = (
        vectors.HashTables(20, 3, width=1.0).buckets(batch)["key"].reshape(-1, 2, 20)
    )
    expected = vectors.collision_probability(math.sqrt(0.1), 1.0) ** 3
    assert (bucket_keys[:, 0] == bucket_keys[:, 1]).mean() == pytest.approx(
        expected, abs=0.02
    )


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    embeddings = np.concatenate(
        [
            make_pairs_with_cosine(0.950001, 400, 1),
            make_pairs_with_cosine(0.949999, 200, 2),
        ]
    )
    result_df = vectors.find_similar_vectors(
        make_embeddings_df(spark, enumerate(embeddings.tolist()))
    )
    linked = collect_by_key(
        result_df.filter("n_links > 0"), "vec_id", "n_links", "component_id", "kept"
    )
    assert len(linked) >= 0.97 * 800 and max(linked) < 800
    assert all(
        row == (1, vec_id - vec_id % 2, vec_id % 2 == 0)
        for vec_id, row in linked.items()
    )


def test_dense_cluster_spanning_multiple_blocks_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 32)
    rng = np.random.default_rng(3)
    cluster = rng.normal(size=16) + 0.25 * rng.normal(size=(150, 16))
    background = rng.normal(size=(100, 16))
    embeddings = rng.permutation(np.concatenate([cluster, cluster[:20], background]))
    unit_vectors = dict(
        enumerate(embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True))
    )
    result_df = vectors.find_similar_vectors(
        make_embeddings_df(spark, enumerate(embeddings.tolist())), recall=1 - 1e-9
    )
    expected = brute_force_link_summary(unit_vectors, lambda a, b: a @ b >= 0.95)
    assert collect_by_key(result_df, "vec_id", "n_links", "component_id") == expected


def test_invalid_vectors_are_not_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (22, [1e-300, 2e-300]),
        (20, [1.0, 2.0]),
    ]
    rows += [
        (23, [1.0, 2.0, 0.0]),
        (24, [-1.0, -2.0]),
        (None, [1.0, 2.0]),
        *enumerate(invalid_vectors),
    ]
    result_df = vectors.find_similar_vectors(make_embeddings_df(spark, rows))
    singletons = {
        vec_id: (0, vec_id, True)
        for vec_id in [*range(len(invalid_vectors)), 23, 24, None]
    }
    linked = {20: (2, 20, True), 21: (2, 20, False), 22: (2, 20, False)}
    assert (
        collect_by_key(result_df, "vec_id", "n_links", "component_id", "kept")
        == singletons | linked
    )


def test_empty_input_returns_no_rows(spark):
    assert vectors.find_similar_vectors(make_embeddings_df(spark, [])).isEmpty()

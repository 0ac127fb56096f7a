"""Tests that the partition-based similarity join finds the same links as an all-pairs comparison."""

import random
import re
from fractions import Fraction

import numpy as np
import pytest

from giftledger.llm import jaccard, linking
from giftledger.operators import relational
from tests.llm.support import (
    make_documents_df,
    replace_random_words,
    brute_force_link_summary,
    generate_text,
)
from tests.support import to_multiset, collect_by_key


def shingles(text, shingle_size):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return {tuple(words[start : start + shingle_size]) for start in starts}


def assert_equals_brute_force(spark, texts, shingle_size, threshold):
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in enumerate(texts, -5)
    }
    expected = brute_force_link_summary(
        shingle_sets, lambda a, b: a and len(a & b) >= Fraction(threshold) * len(a | b)
    )
    docs_df = make_documents_df(spark, enumerate(texts, -5))
    result_df = jaccard.find_similar_documents(docs_df, shingle_size, float(threshold))
    assert sum(n_links for n_links, _ in expected.values()) > len(texts) / 2
    assert collect_by_key(
        result_df, "doc_id", "n_links", "component_id", "n_shingles"
    ) == {
        doc_id: (*expected[doc_id], len(shingle_sets[doc_id]))
        for doc_id in shingle_sets
    }
    no_counts_df = jaccard.find_similar_documents(
        docs_df, shingle_size, float(threshold), count_links=False
    )
    assert to_multiset(no_counts_df) == to_multiset(result_df.drop("n_links"))


def test_edge_case_texts_and_near_threshold_pairs_match_brute_force(spark):
    texts = [None, None, "", " \t", " \t", "One", "oNE\n", "É", "é"]
    texts += ["a b", "a\xa0b", "a b c", "b a"]
    texts += [
        "x " * 4,
        "x " * 50,
        "x " * 3,
        generate_text(40_000),
        replace_random_words(generate_text(40_000), 300, 1),
    ]
    for size in (7, 20, 40, 57, 60, 86, 100, 140, 200, 300):
        words, min_overlap = generate_text(size + 3, size).split(), -(-85 * size // 100)
        texts += [
            " ".join(part)
            for part in (words, words[: min_overlap + 3], words[-min_overlap - 2 :])
        ]
    assert_equals_brute_force(spark, texts, 4, "0.85")


def test_skewed_corpus_matches_brute_force_across_tiles_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 16)
    monkeypatch.setattr(relational, "BROADCAST_LIMIT", 0)
    base_text = generate_text(150, "base")
    shared_passage = generate_text(80, "passage")
    texts = [replace_random_words(base_text, seed % 4, seed) for seed in range(160)]
    texts += [
        f"{shared_passage} {generate_text(seed % 40, seed)}" for seed in range(120)
    ]
    chain_words = generate_text(400, "chain").split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    random.Random(0).shuffle(texts)
    assert_equals_brute_force(spark, texts, 5, "0.8")


@pytest.mark.parametrize("threshold", ["0.5", "1"])
def test_dense_sets_over_small_vocabulary_match_brute_force(spark, threshold):
    rng = random.Random(1)
    texts = [
        " ".join(rng.sample("abcdefghijkl", rng.randint(1, 12))) for _ in range(250)
    ]
    assert_equals_brute_force(spark, texts, 1, threshold)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(200)
    other_text = generate_text(200, 1)
    rows = [
        (5, text),
        (2, replace_random_words(text, 1, 0)),
        (9, text),
        (3, other_text),
        (3, other_text),
        (4, None),
    ]
    docs_df = make_documents_df(
        spark, [*rows, (6, "one"), (6, "two"), (None, text), (None, "no id")]
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == {
        (2,): 1,
        (3,): 1,
        (4,): 1,
        (6,): 1,
        (None,): 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert jaccard.find_similar_documents(make_documents_df(spark, [])).isEmpty()


def test_components_are_labelled_with_minimum_node_id():
    path = np.random.default_rng(0).permutation(np.arange(1, 200))
    assert linking.label_components(201, path[:-1], path[1:]).tolist() == [
        0,
        *[1] * 199,
        200,
    ]

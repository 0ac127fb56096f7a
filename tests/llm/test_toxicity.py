"""Tests for maximal-scoring segments and toxic passage detection. All insults are synthetic."""

import math
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from giftledger.llm import toxicity
from giftledger.llm.segments import ExtremeValues, maximal_segments
from tests.llm.support import (
    LABELS_SCHEMA,
    make_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import to_multiset, collect_by_key, frame

INSULTS = ["zwirg", "quaxer", "quaxish", "quaxling", "quaxly"]


def brute_force_segments(scores, low, high):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [(a, b) for a in range(low, high) for b in range(a + 1, high + 1)]
    start, end = max(
        spans, key=lambda s: (sum(scores[slice(*s)]), s[0] - s[1]), default=(0, 0)
    )
    if (total := sum(scores[start:end])) <= 0:
        return []
    return [
        *brute_force_segments(scores, low, start),
        (start, end, total),
        *brute_force_segments(scores, end, high),
    ]


@settings(deadline=None, max_examples=300, derandomize=True)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 5]), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    hits = [(position, score) for position, score in enumerate(scores) if score > 0]
    assert maximal_segments(hits, -2) == brute_force_segments(scores, 0, len(scores))


def test_fitted_p_values_are_calibrated_on_background_sequences():
    rng, length = random.Random(0), 2000

    def sample_background_segments():
        positions = sorted(rng.sample(range(length), 10))
        return maximal_segments(
            [(position, rng.expovariate(0.5)) for position in positions], -0.5
        )

    sequences = [
        [segment.score for segment in sample_background_segments()] for _ in range(3000)
    ]
    null_model = ExtremeValues.fit(
        3000 * length, sum(map(len, sequences)), sum(map(sum, sequences))
    )
    false_positives = sum(
        null_model.p_value(max(scores), length) <= 0.05 for scores in sequences
    )
    assert false_positives / 3000 == pytest.approx(0.05, abs=0.015)
    assert null_model.surprise(9, 10) - null_model.surprise(9, 1000) == pytest.approx(
        math.log(100)
    )


def make_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(120, seed).split()
    for position in rng.sample(range(len(words)), 3):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            doc_id,
            make_toxic_text(doc_id) if doc_id % 5 == 0 else generate_text(120, doc_id),
        )
        for doc_id in range(400)
    ]
    rows += [
        (doc_id, replace_random_words(f"bystander {make_toxic_text(1)}", 1, doc_id))
        for doc_id in range(400, 700, 5)
    ]
    labels = [(doc_id, None, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    labels += [(0, 1, 0), (1, 1, None), (None, 1, 1), (901, 1, 0), (902, 1, 1)]
    docs_df = make_documents_df(
        spark, [*rows, rows[0], (901, None), (902, ""), (None, "no id")]
    )
    return toxicity.fit(docs_df, frame(spark, LABELS_SCHEMA, labels))


def test_lexicon_contains_only_insults_despite_near_duplicates(model):
    assert {"zwirg", "quax*"} <= model.lexicon.log_odds.keys()
    assert all(term.startswith(("zwir", "quax")) for term in model.lexicon.log_odds)
    assert model.lexicon.background < 0


def test_finds_all_toxic_passages_in_long_text(spark, model):
    first = "ZWIRG, du—quaxoid"
    second = "Quaxer zwirg"
    text = (
        f"é😀 {generate_text(60_000, 1)} “{first}” {generate_text(60_000, 2)} {second}!"
    )
    scored_df = toxicity.score(
        make_documents_df(spark, [(1, text), (2, generate_text(120_000, 3))]), model
    )
    results = collect_by_key(scored_df, "doc_id", "score", "passages")
    (toxic_score, toxic_doc_passages), (clean_score, clean_doc_passages) = (
        results[1],
        results[2],
    )
    assert [text[passage.start : passage.end] for passage in toxic_doc_passages] == [
        first,
        second,
    ]
    assert toxic_score > 0.5 > clean_score and clean_doc_passages == []


def test_scores_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, make_toxic_text(7)),
        (4, generate_text(9)),
        (4, generate_text(9)),
    ]
    scored_df = toxicity.score(make_documents_df(spark, rows), model)
    predictions = to_multiset(
        scored_df.filter("score > 0 AND score < 1").selectExpr("doc_id", "score >= 0.5")
    )
    assert predictions == Counter((doc_id, doc_id is None) for doc_id, _ in rows)
    assert toxicity.score(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 1, 1)]])
def test_flags_nothing_when_training_data_lacks_a_class(spark, labels):
    docs_df = make_documents_df(spark, [(1, make_toxic_text(1)), (2, None)])
    untrained_model = toxicity.fit(docs_df, frame(spark, LABELS_SCHEMA, labels))
    assert (
        toxicity.score(docs_df, untrained_model)
        .filter("score >= 0.5 OR evidence > 0")
        .isEmpty()
    )

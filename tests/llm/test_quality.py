"""Tests that text statistics match brute force and cutoffs respect the false rejection bound."""

import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate, takewhile
from math import comb

from pyspark.sql.functions import col, collect_list, expr, lit

from giftledger.llm import quality
from giftledger.llm.quality import QualityPolicy, Rule
from tests.llm.support import LABELS_SCHEMA, make_documents_df, generate_text
from tests.support import to_multiset, collect_by_key, frame, get_query_plan

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
STATISTICS_SCHEMA = (
    "doc_id long, stratum string, n_words long, n_repeat_words long, noise double"
)


def brute_force_counts(text):
    words = re.findall(quality.WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(quality.WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_statistics_match_brute_force_without_python_udfs_or_shuffle(spark):
    texts = [
        None,
        "",
        " \n\n \n",
        "a a a",
        "a a a a",
        "a b c x a b\nc",
        "😀\xa0é <b>\x0b|\x1c",
    ]
    texts += [
        "x\ny\nx\nx\r\n x\n\n",
        "A b c a b c",
        generate_text(100_000) + " " + generate_text(500),
    ]
    stats_df = quality.text_statistics(make_documents_df(spark, enumerate(texts)))
    expected = {
        doc_id: brute_force_counts(text or "") for doc_id, text in enumerate(texts)
    }
    assert collect_by_key(stats_df, "doc_id", *COUNT_COLUMNS) == expected
    assert not re.search(
        "Python|Pandas|Arrow|Exchange", get_query_plan(stats_df, "simple")
    )


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    words_df = spark.range(300_000).selectExpr("string(id) AS word")
    grouped_by_hash = words_df.groupBy(expr("shiftleft(xxhash64('a', 'b', word), 32)"))
    colliding_words = (
        grouped_by_hash.agg(collect_list("word").alias("words"))
        .where("size(words) > 1")
        .first()
        .words
    )
    trigram_a, trigram_b = (f"a b {word} " for word in colliding_words[:2])
    docs_df = make_documents_df(
        spark,
        [(1, trigram_a + trigram_b), (2, trigram_a + trigram_b + "x " + trigram_a)],
    )
    assert collect_by_key(
        quality.text_statistics(docs_df), "doc_id", "n_repeat_words"
    ) == {1: 0, 2: 6}


def test_tolerated_failures_match_exact_binomial_cdf(spark):
    def compute_exact(n):
        terms = (Fraction(comb(n, k) * 49 ** (n - k), 50**n) for k in range(n + 1))
        return (
            len(
                list(
                    takewhile(
                        lambda total: total <= Fraction(1, 100), accumulate(terms)
                    )
                )
            )
            - 1
        )

    trials_df = frame(
        spark, "n long", [(n,) for n in (0, 1, 227, 228, 1000, 3000, 10**6)]
    )
    actual = collect_by_key(
        trials_df, "n", quality.tolerated_failures(col("n"), 0.02, lit(0.01))
    )
    assert abs(actual.pop(10**6) - (20_000 - 2.326 * 140)) < 2
    assert actual == {n: compute_exact(n) for n in actual} and (
        actual[227],
        actual[228],
    ) == (-1, 0)


def test_false_rejection_bound_holds_per_stratum_when_classes_overlap(spark):
    # Noise is uniform up to the stratum's maximum for good rows, and up to 1 for the more common bad rows.
    strata = {
        "narrow": (0.2, 1000),
        "wide": (0.8, 1000),
        "rare": (0.5, 20),
        None: (0.5, 20),
    }
    cases = [
        (name, max_noise * (n + 0.5) / size, 1)
        for name, (max_noise, size) in strata.items()
        for n in range(size)
    ]
    cases += [(name, (n + 0.5) / 8000, 0) for name in strata for n in range(8000)]
    stats_df = frame(
        spark,
        STATISTICS_SCHEMA,
        [(doc_id, c[0], 99, 0, c[1]) for doc_id, c in enumerate(cases)],
    )
    labels_df = frame(
        spark,
        LABELS_SCHEMA,
        [(doc_id, case[2], None) for doc_id, case in enumerate(cases)],
    )
    rules = [Rule("noisy", "noise")]
    policy = QualityPolicy(rules=rules, max_false_rejection=0.05, rejection_cost=1)

    cutoffs_df = quality.calibrate(stats_df, labels_df, policy)
    cutoffs = collect_by_key(cutoffs_df, "stratum", "cutoff")
    assert cutoffs.keys() == {"narrow", "wide"}
    assert all(
        0.02 < 1 - cutoff / strata[name][0] < 0.04 for name, cutoff in cutoffs.items()
    )
    actual = collect_by_key(
        quality.apply_cutoffs(stats_df, cutoffs_df, policy), "doc_id", "kept"
    )
    assert actual == {
        doc_id: noise <= cutoffs.get(name, 1)
        for doc_id, (name, noise, _) in enumerate(cases)
    }


def test_stratum_with_enough_labels_is_calibrated_separately(spark):
    # 0.95 ** n falls below 0.05 / 3 at 80 labels, and below 0.05 / 4 at 86.
    sizes = {"first": 100, "second": 80, "third": 80}
    cases = [(name, 0.1, 1) for name, size in sizes.items() for _ in range(size)]
    cases += [(name, 0.9, 0) for name in sizes]
    stats_df = frame(
        spark,
        STATISTICS_SCHEMA,
        [(doc_id, c[0], 99, 0, c[1]) for doc_id, c in enumerate(cases)],
    )
    labels_df = frame(
        spark,
        LABELS_SCHEMA,
        [(doc_id, case[2], None) for doc_id, case in enumerate(cases)],
    )
    policy = QualityPolicy(rules=[Rule("noisy", "noise")], max_false_rejection=0.05)
    cutoffs_df = quality.calibrate(stats_df, labels_df, policy)
    assert collect_by_key(cutoffs_df, "stratum", "n_good") == {
        "first": 100,
        "second": 80,
        None: 80,
    }


def test_rejects_low_quality_text_in_rare_languages_when_common_language_is_not_pooled(
    spark,
):
    # The low-quality text is synthetic and deliberately corrupted.
    corrupted_text = generate_text(60).replace(" ", "## ")
    long_words = " ".join(word * 4 for word in generate_text(60).split())
    rows = [(doc_id, generate_text(60, doc_id), "en") for doc_id in range(600)] + [
        (600, long_words, "rare")
    ]
    labels = [(doc_id, 1, 0) for doc_id, _, _ in rows] + [(700, 0, 0)]
    rows += [
        (700, corrupted_text, "en"),
        (701, corrupted_text, "rare"),
        (702, corrupted_text, None),
        (703, generate_text(60), None),
    ]
    result_df = quality.judge(
        make_documents_df(spark, rows), frame(spark, LABELS_SCHEMA, labels)
    )
    assert {row.doc_id for row in result_df.where("NOT kept").collect()} == {
        700,
        701,
        702,
    }


def test_rejects_low_quality_text_and_handles_edge_case_rows(spark):
    rows = [(doc_id, generate_text(60, doc_id), "en") for doc_id in range(300)]
    rows += [
        (doc_id, generate_text(60, doc_id).replace(" ", "## "), "en")
        for doc_id in range(300, 310)
    ]
    labels = [(doc_id, int(doc_id < 300), 0) for doc_id in range(305)] + [
        (0, 0, 0),
        (305, None, None),
    ]
    rows += [
        (400, None),
        (401, ""),
        (402, generate_text(49)),
        (None, generate_text(50)),
        rows[0],
    ]
    result_df = quality.judge(
        make_documents_df(spark, rows), frame(spark, LABELS_SCHEMA, labels)
    )
    assert result_df.count() == len(rows)
    assert set(
        to_multiset(
            result_df.where("NOT kept").select("doc_id", "base_failed", "failed_rules")
        )
    ) == {
        *((doc_id, False, ("symbols", "word_length")) for doc_id in range(300, 310)),
        *((doc_id, True, ()) for doc_id in (400, 401, 402)),
    }


def test_applies_only_base_rules_without_labels(spark):
    empty_labels_df = frame(spark, LABELS_SCHEMA, [])
    half_repeated = (
        f"{generate_text(25, 1)} {generate_text(50, 2)} {generate_text(25, 1)}"
    )
    over_half_repeated = (
        f"{generate_text(25, 1)} {generate_text(49, 2)} {generate_text(25, 1)}"
    )
    docs_df = make_documents_df(spark, [(1, half_repeated), (2, over_half_repeated)])
    assert collect_by_key(
        quality.judge(docs_df, empty_labels_df), "doc_id", "kept"
    ) == {1: True, 2: False}
    assert quality.judge(make_documents_df(spark, []), empty_labels_df).isEmpty()

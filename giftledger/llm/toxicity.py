"""Detect toxic passages as maximal scoring segments of word log-odds.

Spark counts words and their stems in labelled documents. Terms that are significantly more frequent
in toxic documents are scored by their log-odds under a Dirichlet prior (Monroe, Colaresi and Quinn,
2008), and all other words share a slightly negative background score. A holdout set is used to fit
the null distribution of segment scores in clean text and to calibrate the toxicity probability.
A short insult in a long text is therefore not averaged away, and length alone does not flag a text.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    desc,
    explode,
    left,
    lit,
    log,
    median,
    pmod,
    when,
    xxhash64,
)

from giftledger.llm.batches import (
    ColumnBatch,
    to_binary_array,
    map_batches,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    to_bytes,
)
from giftledger.llm.segments import ExtremeValues, Segment, maximal_segments
from giftledger.llm.storage import materialize
from giftledger.llm.words import Words
from giftledger.operators.skew import skewed_join
from giftledger.sources.scratch import temporary_folder

# Words are delimited by non-alphanumeric ASCII and two Unicode ranges of punctuation and symbols.
WORD_PATTERN = re.compile("[0-9A-Za-z\u00c0-\u1fff\u3000-\U0010ffff]+")
_WORD_BYTES = np.array(
    [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
)
_SYMBOL_BYTE_LENGTHS = {0xC2: 2, 0xE2: 3}

# A stem is a prefix of a longer word followed by STEM_MARK. Stems match unseen inflections.
STEM_LENGTHS = (4, 5, 6, 7)
STEM_MARK = "*"

# Training documents are near duplicates if they share most of their SKETCH_SIZE sampled shingles.
SKETCH_SIZE = 9
SKETCH_WORDS = 4

# One in this many training documents is held out for calibration.
CALIBRATION_FOLDS = 4

# When fitting the tail, clip segment scores from clean documents to this far above the floor.
# Otherwise a single mislabelled document would make high scores look insignificant.
MAX_EXCESS = 8

_SCORES_SCHEMA = (
    "doc_id long, score double, evidence double,"
    " passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Limits, thresholds and priors for training.

    Attributes:
        max_documents: Maximum number of labelled documents to train on, sampled by hash.
        max_terms: Maximum number of words and stems in the lexicon, ranked by significance.
        prior: Dirichlet pseudo-count per term, split between the classes in proportion to size.
        min_log_odds: Minimum log-odds for a term to be included.
        min_significance: Minimum likelihood-ratio (G-test) statistic for a term to be included.
    """

    max_documents: int = 50_000
    max_terms: int = 50_000
    prior: float = 1.0
    min_log_odds: float = 2.0
    min_significance: float = 15.0


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase tokens matching ``WORD_PATTERN``."""
    data, offsets = to_bytes(texts)
    normalized = _WORD_BYTES[data]
    for lead_byte, length in _SYMBOL_BYTE_LENGTHS.items():
        normalized[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            ord(" ")
        )
    words = Words.split(to_binary_array(normalized, offsets).view(pa.string()))
    lowercased = pc.utf8_lower(words.vocabulary).dictionary_encode()
    return Words(
        lowercased.indices.to_numpy()[words.codes], words.offsets, lowercased.dictionary
    )


@dataclass(frozen=True)
class Lexicon:
    """The ``log_odds`` of toxic words and stems, and the ``background`` score of other words."""

    log_odds: dict[str, float]
    background: float

    def _scores(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the maximum log-odds over each word and its stems, or zero if none match."""
        terms = pa.array(self.log_odds, pa.string())
        values = np.array([*self.log_odds.values(), 0.0])

        def get_log_odds(tokens: pa.Array) -> np.ndarray:
            return values[pc.index_in(tokens, terms).fill_null(len(terms)).to_numpy()]

        scores = get_log_odds(vocabulary)
        lengths = pc.utf8_length(vocabulary).to_numpy()
        for length in STEM_LENGTHS:
            prefixes = pc.utf8_slice_codeunits(vocabulary, 0, length)
            stems = pc.binary_join_element_wise(prefixes, STEM_MARK, "")
            scores = np.maximum(scores, get_log_odds(stems) * (lengths > length))
        return scores

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, list[Segment]]]:
        """Yield the word count and maximal scoring segments of each text."""
        words = _tokenize(texts)
        scores = self._scores(words.vocabulary)[words.codes]
        hits = np.flatnonzero(scores)
        hit_offsets = hits.searchsorted(words.offsets)
        positions = (
            hits - np.repeat(words.offsets[:-1], np.diff(hit_offsets))
        ).tolist()
        scored_hits = list(zip(positions, scores[hits].tolist()))
        for n_words, start, end in zip(
            words.lengths.tolist(), hit_offsets, hit_offsets[1:]
        ):
            yield n_words, maximal_segments(scored_hits[start:end], self.background)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its null model (``chance``) and a logistic calibration on log(1 + evidence)."""

    lexicon: Lexicon
    chance: ExtremeValues
    intercept: float
    slope: float

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        """Convert each document's evidence to a calibrated toxicity probability."""
        return _sigmoid(self.intercept + self.slope * np.log1p(evidence))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _near_duplicate_weights(texts: DataFrame, scratch_dir: str) -> DataFrame:
    """Weight each text by the inverse of its near-duplicate count.

    Otherwise every word of a heavily duplicated toxic document would be learnt as toxic.
    """

    def sketch_batch(batch: pa.RecordBatch) -> ColumnBatch:
        shingles, sizes = Words.split(batch["text"]).hashed_shingles(SKETCH_WORDS)
        sketch_sizes = np.minimum(sizes, SKETCH_SIZE)
        min_hashes = shingles[
            concat_ranges(lengths_to_offsets(sizes)[:-1], sketch_sizes)
        ]
        return {
            "doc_id": batch["doc_id"].take(lengths_to_parent_indices(sketch_sizes)),
            "shingle": min_hashes.view(np.int64),
        }

    sketches_df = materialize(
        map_batches(texts, sketch_batch, "doc_id long, shingle long"),
        "sketches",
        scratch_dir,
    )
    shingle_counts_df = (
        sketches_df.groupBy("shingle")
        .agg(count("*").alias("crowd"))
        .filter("crowd > 1")
    )
    with_counts_df = skewed_join(
        sketches_df, shingle_counts_df, ["shingle"], "doc_id", "left"
    ).fillna(1, "crowd")
    weights_df = with_counts_df.groupBy("doc_id").agg(
        (1 / median("crowd")).alias("weight")
    )
    return materialize(weights_df, "weights", scratch_dir)


def _count_words(batch: pa.RecordBatch) -> ColumnBatch:
    """Compute each word's weighted document frequency by class, with and without the holdout."""
    words = _tokenize(batch["text"])
    codes, sizes = words.numbered_shingles(1)
    weight = batch["weight"].to_numpy()
    toxic = batch["toxic"].to_numpy()
    train_mask = ~batch["held_back"].to_numpy(zero_copy_only=False)
    weights_by_class = {"toxic": weight * toxic, "clean": weight * (1 - toxic)}
    weights_by_class |= {
        f"{name}_counted": weights * train_mask
        for name, weights in weights_by_class.items()
    }
    return {"word": words.vocabulary} | {
        name: np.bincount(codes - 1, np.repeat(weights, sizes), len(words.vocabulary))
        for name, weights in weights_by_class.items()
    }


def _count_terms(sample_df: DataFrame) -> DataFrame:
    """Aggregate counts for words and stems seen in toxic documents. The term "" holds the totals."""
    count_cols = ["toxic", "clean", "toxic_counted", "clean_counted"]
    schema = ", ".join(["word string", *(f"{name} double" for name in count_cols)])
    stems = [
        when(
            F.length("word") > length, concat(left("word", lit(length)), lit(STEM_MARK))
        )
        for length in STEM_LENGTHS
    ]
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    return (
        map_batches(sample_df, _count_words, schema, 12 * 2**20)
        .groupBy("word")
        .agg(*sum_exprs)
        .select(explode(array(lit(""), "word", *stems)).alias("term"), *count_cols)
        .filter("term IS NOT NULL")
        .groupBy("term")
        .agg(*sum_exprs)
        .filter("toxic > 0")
    )


def _build_lexicon(
    terms_df: DataFrame, toxic_col: str, clean_col: str, config: TrainingConfig
) -> Lexicon:
    counts_df = terms_df.select(
        "term", col(toxic_col).alias("toxic"), col(clean_col).alias("clean")
    )
    _, n_toxic, n_clean = counts_df.filter("term = ''").first() or ("", 0, 0)
    if not (n_toxic and n_clean):
        return Lexicon({}, -1.0)
    class_share = {
        "toxic": n_toxic / (n_toxic + n_clean),
        "clean": n_clean / (n_toxic + n_clean),
    }

    def log_rate(label: str) -> Column:
        return log(col(label) / class_share[label] + config.prior)

    def deviance(label: str) -> Column:
        expected = class_share[label] * (col("toxic") + col("clean"))
        return when(
            col(label) > 0, 2 * col(label) * log(col(label) / expected)
        ).otherwise(0)

    top_terms = (
        counts_df.withColumn("log_odds", log_rate("toxic") - log_rate("clean"))
        .withColumn("significance", deviance("toxic") + deviance("clean"))
        .filter(col("log_odds") >= config.min_log_odds)
        .filter(col("significance") >= config.min_significance)
        .orderBy(desc("significance"), "term")
        .take(config.max_terms)
    )
    log_odds = {row.term: row.log_odds for row in top_terms}

    def has_shorter_stem(term: str) -> bool:
        bare_term = term.removesuffix(STEM_MARK)
        return any(
            bare_term[:n] + STEM_MARK in log_odds
            for n in STEM_LENGTHS
            if n < len(bare_term)
        )

    root_terms = [row for row in top_terms if not has_shorter_stem(row.term)]
    background_toxic = (n_toxic - sum(row.toxic for row in root_terms)) / class_share[
        "toxic"
    ] + config.prior
    background_clean = (n_clean - sum(row.clean for row in root_terms)) / class_share[
        "clean"
    ] + config.prior
    return Lexicon(log_odds, min(math.log(background_toxic / background_clean), -1e-6))


def _fit_platt_scaling(
    x: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling. Smoothed targets keep the coefficients finite for separable classes."""
    n_toxic = weights @ labels
    n_clean = weights @ (1 - labels)
    target = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    # Weak prior that determines the fit when there is no data: even odds at the evidence for p = 0.001.
    prior = np.array([-2 * math.log1p(math.log(1000)), 2.0])
    precision = 0.1
    design = np.column_stack([np.ones_like(x), x])
    coefs = prior
    for _ in range(100):
        fitted = _sigmoid(design @ coefs)
        gradient = design.T @ (weights * (target - fitted)) - precision * (
            coefs - prior
        )
        hessian = (
            design.T * (weights * fitted * (1 - fitted))
        ) @ design + precision * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs = coefs + step / max(1.0, np.abs(step).max())
    return float(coefs[0]), max(float(coefs[1]), 0.0)


def _calibrate(
    holdout_df: DataFrame, lexicon: Lexicon, floor: float, scratch_dir: str
) -> tuple[ExtremeValues, float, float]:
    def scan_batch(batch: pa.RecordBatch) -> ColumnBatch:
        n_words, segments_by_doc = zip(*lexicon.scan(batch["text"]))
        scores = [
            [segment.score for segment in segments] for segments in segments_by_doc
        ]
        return {
            "toxic": batch["toxic"],
            "weight": batch["weight"],
            "n": n_words,
            "scores": scores,
        }

    schema = "toxic int, weight double, n long, scores array<double>"
    scores_df = materialize(
        map_batches(holdout_df, scan_batch, schema), "held-back", scratch_dir
    )
    totals_df = scores_df.filter("toxic = 0").selectExpr(
        "sum(weight * n)",
        "sum(weight * size(scores))",
        f"sum(weight * aggregate(scores, 0d, (sum, x) -> sum + least(x, {floor + MAX_EXCESS})))",
    )
    null_model = ExtremeValues.fit(
        *(total or 0.0 for total in totals_df.first()), floor
    )

    def bin_evidence(batch: pa.RecordBatch) -> ColumnBatch:
        evidence = list(
            map(
                null_model.evidence, batch["scores"].to_pylist(), batch["n"].to_pylist()
            )
        )
        log_evidence = np.log1p(evidence).round(2)
        return {"x": log_evidence, "toxic": batch["toxic"], "weight": batch["weight"]}

    binned_df = map_batches(
        scores_df, bin_evidence, "x double, toxic int, weight double"
    )
    histogram = np.array(binned_df.groupBy("x", "toxic").sum("weight").collect(), float)
    return null_model, *_fit_platt_scaling(*histogram.reshape(-1, 3).T)


def fit(
    docs_df: DataFrame, labels_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the full text of documents whose ``toxic`` label in ``labels_df`` is 0 or 1.

    Null labels are ignored, and conflicting labels resolve to toxic. A group of near duplicates has
    about the weight of one document. If either class is missing, the lexicon is empty.
    """
    sampled_labels_df = (
        labels_df.filter(col("toxic").isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(config.max_documents)
        .withColumn("held_back", pmod(F.hash("doc_id"), CALIBRATION_FOLDS) == 0)
    )
    with temporary_folder(docs_df.sparkSession, "toxicity") as scratch_dir:
        texts_df = docs_df.select(col("doc_id").cast("long"), "text").join(
            broadcast(sampled_labels_df), "doc_id"
        )
        texts_df = materialize(texts_df, "texts", scratch_dir)
        weights_df = broadcast(_near_duplicate_weights(texts_df, scratch_dir))
        sample_df = texts_df.join(weights_df, "doc_id", "left").fillna(1.0, "weight")

        terms_df = materialize(_count_terms(sample_df), "terms", scratch_dir)
        train_lexicon = _build_lexicon(
            terms_df, "toxic_counted", "clean_counted", config
        )
        calibration = _calibrate(
            sample_df.filter("held_back"),
            train_lexicon,
            config.min_log_odds,
            scratch_dir,
        )
        return ToxicityModel(
            _build_lexicon(terms_df, "toxic", "clean", config), *calibration
        )


def score(
    docs_df: DataFrame, model: ToxicityModel, max_p_value: float = 0.01
) -> DataFrame:
    """Score each row for toxicity based only on its full ``text``, without a shuffle.

    Null and empty texts have zero evidence and so get the lowest score. Duplicate rows and rows
    with a null id are scored like any other.

    Returns:
        ``doc_id``, the probability ``score``, the ``evidence``, and all ``passages`` with a p-value
        of at most ``max_p_value``. A passage is ``text[start:end]``, with offsets in code points.
    """

    def extract_passages(
        text: pa.Scalar, n_words: int, segments: list[Segment]
    ) -> list[tuple]:
        with_p_values = (
            (segment, model.chance.p_value(segment.score, n_words))
            for segment in segments
        )
        significant = [
            (segment, p_value)
            for segment, p_value in with_p_values
            if p_value <= max_p_value
        ]
        spans = (
            [word.span() for word in WORD_PATTERN.finditer(text.as_py())]
            if significant
            else []
        )
        return [
            (spans[s.start][0], spans[s.end - 1][1], s.score, p_value)
            for s, p_value in significant
        ]

    def score_batch(batch: pa.RecordBatch) -> ColumnBatch:
        scans = list(model.lexicon.scan(batch["text"]))
        evidence = [
            model.chance.evidence((s.score for s in segments), n)
            for n, segments in scans
        ]
        return {
            "doc_id": batch["doc_id"],
            "score": model.probability(np.array(evidence)),
            "evidence": evidence,
            "passages": [
                extract_passages(text, *scan)
                for text, scan in zip(batch["text"], scans)
            ],
        }

    return map_batches(
        docs_df.select(col("doc_id").cast("long"), "text"), score_batch, _SCORES_SCHEMA
    )

"""Quality filters with cutoffs calibrated to bound the false rejection rate.

Cutoffs are chosen by Learn-then-Test (Angelopoulos et al., 2021). For every stratum and rule, each
cutoff on a fixed grid has the null hypothesis "it rejects too many good documents", checked with
an exact binomial test on labelled documents. A rule's cutoffs are nested, so they form a fixed
sequence and count as one test. A Bonferroni correction is applied across strata and rules. All
certified cutoffs are then valid simultaneously, so the most useful one can be selected freely.

Only built-in Spark functions are used, and no text is shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import log1p

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    desc,
    exp,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from giftledger.llm.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
CAPITALS_PATTERN = r"\p{Lu}{2,}"
WINDOW_WORDS = 3

# Number of equal steps in the grid of candidate cutoffs, from zero to a rule's ceiling.
GRID_STEPS = 200

# Stratum number of the pool that combines all strata with too few labels.
POOLED_STRATUM = 0


@dataclass(frozen=True)
class Rule:
    """Rejects documents whose ``signal``, a SQL expression on text statistics, exceeds a cutoff."""

    name: str
    signal: str
    ceiling: float = 1.0

    def step(self) -> Column:
        """Return the lowest grid step that the signal does not exceed."""
        step = ceil(coalesce(expr(self.signal), lit(0)) * GRID_STEPS / self.ceiling)
        return least(step, lit(GRID_STEPS + 1)).cast("int")


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)"),
    Rule("capitals", "try_divide(n_capital_runs, n_words)"),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)"),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)"),
    Rule("word_length", "try_divide(word_chars, n_words)", ceiling=40.0),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Base rule thresholds and error bounds for quality filtering.

    Attributes:
        min_words: Minimum word count required by the base rules.
        max_repeat_percent: Maximum percentage of words in repeated trigrams under the base rules.
        max_false_rejection: Maximum fraction of a stratum's good documents that all ``rules``
            combined may reject, among those passing the base rules. Split equally across rules.
        error_probability: Probability that any stratum exceeds that bound, assuming its labelled
            documents are an independent sample.
        rejection_cost: Number of bad documents a cutoff must reject to offset one false rejection.
        max_strata: Maximum number of strata calibrated separately, ranked by good label count. The
            rest are pooled, which bounds the size of the cutoff table. Strata with too few good
            labels to pass the binomial test are also pooled.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    rules: Sequence[Rule] = RULES
    max_false_rejection: float = 0.1
    error_probability: float = 0.05
    rejection_cost: float = 10.0
    max_strata: int = 1000


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return transform(array(value), body)[0]


def _ngram_at(words: Column, start: Column) -> list[Column]:
    return [words[start], *(words[start + offset] for offset in range(1, WINDOW_WORDS))]


def _duplicate_starts(
    entries: Column,
    same: Callable[[Column, Column], Column],
    start: Callable[[Column], Column],
) -> Column:
    """Return the ``start`` of each duplicate entry, comparing sorted neighbours with ``same``."""

    def find_adjacent_duplicates(ordered: Column) -> Column:
        all_but_last = F.slice(ordered, 1, greatest(size(ordered) - 1, lit(0)))
        matches = transform(
            all_but_last, lambda entry, i: when(same(entry, ordered[i + 1]), i)
        )
        return transform(
            array_compact(matches),
            lambda i: array(start(ordered[i]), start(ordered[i + 1])),
        )

    return array_distinct(flatten(_bind(sort_array(entries), find_adjacent_duplicates)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Each n-gram is first packed into one integer (hash in the high bits, start index in the low
    bits), since integers sort much faster than strings. Only the few n-grams that share a hash are
    then compared as text.
    """

    def build_hash_entry(start: Column) -> Column:
        return shiftleft(xxhash64(*_ngram_at(words, start)), 32).bitwiseOR(start)

    def build_text_entry(start: Column) -> Column:
        text = concat_ws(" ", *_ngram_at(words, start))
        return struct(text.alias("text"), start.alias("start"))

    candidate_starts = _duplicate_starts(
        transform(sequence(lit(0), size(words) - WINDOW_WORDS), build_hash_entry),
        same=lambda left, right: shiftright(left.bitwiseXOR(right), 32) == 0,
        start=lambda entry: entry.bitwiseAND(2**32 - 1).cast("int"),
    )
    repeated_starts = _duplicate_starts(
        transform(candidate_starts, build_text_entry),
        same=lambda left, right: left["text"] == right["text"],
        start=lambda entry: entry["start"],
    )
    positions = transform(
        repeated_starts, lambda start: sequence(start, start + (WINDOW_WORDS - 1))
    )
    n_covered = size(array_distinct(flatten(positions)))
    return when(size(words) > WINDOW_WORDS, n_covered).otherwise(0)


def text_statistics(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``stratum`` and the counts used by the rules for every row of ``docs``.

    Words are delimited by ASCII whitespace, and only lines containing a word are counted. All
    counts are zero for null or empty text.
    """
    text = coalesce("text", lit(""))

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capital_runs": regexp_count(text, lit(CAPITALS_PATTERN)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in metrics.items())
        )

    parts = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    return docs.select(
        "doc_id",
        col(stratum_col).cast("string").alias("stratum"),
        inline(transform(array(parts), compute_counts)),
    )


def _fails_base_rules(policy: QualityPolicy) -> Column:
    is_repetitive = 100 * col("n_repeat_words") > policy.max_repeat_percent * col(
        "n_words"
    )
    return (col("n_words") < policy.min_words) | is_repetitive


def tolerated_failures(trials: Column, rate: float, alpha: Column) -> Column:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= alpha, or -1 if there is none.

    With k failures or fewer, the Clopper-Pearson upper bound on the true rate is at most ``rate``.
    ``alpha`` must be below 1/2. Terms are summed in log space because the first ones underflow.
    """

    def make_state(log_pmf: Column, log_cdf: Column, best_k: Column) -> Column:
        return struct(
            log_pmf.alias("term"),
            log_cdf.alias("total"),
            best_k.cast("long").alias("best"),
        )

    def update_state(acc: Column, k: Column) -> Column:
        log_pmf = acc["term"] + log((trials - k) / (k + 1) * (rate / (1 - rate)))
        log_cdf = acc["total"] + F.log1p(exp(log_pmf - acc["total"]))
        best_k = when(acc["total"] <= log(alpha), k).otherwise(acc["best"])
        return make_state(log_pmf, log_cdf, best_k)

    log_p_zero = trials * F.log1p(lit(-rate))
    failure_counts = sequence(lit(0).cast("long"), floor(trials * rate))
    return aggregate(
        failure_counts, make_state(log_p_zero, log_p_zero, lit(-1)), update_state
    )["best"]


def _with_stratum_number(df: DataFrame, strata: DataFrame) -> DataFrame:
    joined_df = df.join(broadcast(strata), "stratum", "left")
    return joined_df.fillna(POOLED_STRATUM, "stratum_number")


def calibrate(
    statistics: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Choose each stratum's cutoffs from ``labels`` (``doc_id``, ``quality``: 1 good, 0 bad).

    Null labels are ignored, and documents with conflicting labels count as good. The certified
    cutoff with the best trade-off between true and false rejections is selected, with ties resolved
    to the middle one. A rule with no certified cutoff of positive gain is disabled and has no row.

    Returns:
        At most ``max_strata`` + 1 rows per rule. The pooled stratum's ``stratum`` is null. A
        stratum with all rules disabled has a single row with a null ``rule``.
    """
    return _certify_cutoffs(_label_histogram(statistics, labels, policy), policy)


def _label_histogram(
    statistics: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    doc_labels = labels.filter(col("quality").isin(0, 1))
    doc_labels = doc_labels.groupBy("doc_id").agg(
        F.max("quality").cast("long").alias("good")
    )
    holdout = statistics.filter(~_fails_base_rules(policy)).join(doc_labels, "doc_id")
    steps = create_map(
        *(part for r in policy.rules for part in (lit(r.name), r.step()))
    )
    return materialize(
        holdout.select("stratum", "good", explode(steps).alias("rule", "step"))
        .groupBy("stratum", "rule", "step")
        .agg(F.sum("good").alias("good"), F.sum(1 - col("good")).alias("bad")),
        "quality-histogram",
    )


def _certify_cutoffs(histogram: DataFrame, policy: QualityPolicy) -> DataFrame:
    rate = policy.max_false_rejection / len(policy.rules)

    # Calibrate a stratum separately only if a cutoff with no false rejections would pass the test,
    # at the significance level shared with the pool and all higher-ranked strata.
    n_tests = (col("stratum_number") + 1) * len(policy.rules)
    has_enough_labels = col("good") * log1p(-rate) <= log(
        policy.error_probability / n_tests
    )
    sort_keys = [desc("good"), "stratum"]
    strata = (
        histogram.filter(
            col("stratum").isNotNull() & (col("rule") == policy.rules[0].name)
        )
        .groupBy("stratum")
        .agg(F.sum("good").alias("good"))
        .orderBy(*sort_keys)
        .limit(policy.max_strata)
        .withColumn("stratum_number", row_number().over(Window.orderBy(*sort_keys)))
        .filter(has_enough_labels)
    )
    strata = materialize(strata.drop("good"), "quality-strata")
    alpha = policy.error_probability / ((strata.count() + 1) * len(policy.rules))

    def count_rejected(label: str) -> Column:
        rejected_bins = F.filter("bins", lambda bucket: bucket["step"] > col("step"))
        return aggregate(
            rejected_bins, lit(0).cast("long"), lambda acc, bucket: acc + bucket[label]
        )

    group_keys = ["stratum_number", "rule"]
    certified = (
        _with_stratum_number(histogram, strata)
        .groupBy(*group_keys, "step")
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        .groupBy(*group_keys)
        .agg(
            collect_list(struct("step", "good", "bad")).alias("bins"),
            F.sum("good").alias("n_good"),
        )
        .withColumn("tolerated", tolerated_failures(col("n_good"), rate, lit(alpha)))
        .withColumn("step", explode(sequence(lit(0), lit(GRID_STEPS))))
        .withColumns(
            {
                "good_rejected": count_rejected("good"),
                "bad_rejected": count_rejected("bad"),
            }
        )
        .filter(col("good_rejected") <= col("tolerated"))
        .withColumn(
            "gain", col("bad_rejected") - policy.rejection_cost * col("good_rejected")
        )
        .filter("gain > 0")
    )
    cutoff_stats = struct(
        "step", "n_good", "tolerated", "good_rejected", "bad_rejected"
    )
    ceilings = create_map(
        *(lit(part) for r in policy.rules for part in (r.name, r.ceiling))
    )
    cutoffs = (
        certified.withColumn(
            "best_gain", F.max("gain").over(Window.partitionBy(*group_keys))
        )
        .filter("gain = best_gain")
        .groupBy(*group_keys)
        .agg(sort_array(collect_list(cutoff_stats)).alias("tied"))
        .select(*group_keys, inline(expr("slice(tied, int(size(tied) / 2) + 1, 1)")))
        .withColumn("cutoff", col("step") * ceilings[col("rule")] / GRID_STEPS)
    )
    return materialize(
        cutoffs.join(strata, "stratum_number", "full"), "quality-cutoffs"
    )


def _fill_pooled_cutoffs(cutoffs: DataFrame, histogram: DataFrame) -> DataFrame:
    """Fall back to each rule's most lenient cutoff if the pooled stratum has no cutoffs.

    Fallback cutoffs are raised as needed so that no pooled document labelled good is rejected.
    """
    if not cutoffs.filter(col("stratum_number") == POOLED_STRATUM).isEmpty():
        return cutoffs
    fallback_steps = cutoffs.filter("rule IS NOT NULL").select("rule", "step")
    pooled_good_bins = (
        histogram.filter("good > 0")
        .join(broadcast(cutoffs.select("stratum")), "stratum", "left_anti")
        .join(broadcast(fallback_steps.select("rule")), "rule", "left_semi")
    )
    steps = fallback_steps.unionByName(pooled_good_bins.select("rule", "step"))
    pooled_cutoffs = steps.groupBy("rule").agg(F.max("step").alias("step"))
    pooled_cutoffs = pooled_cutoffs.withColumn("stratum_number", lit(POOLED_STRATUM))
    return cutoffs.unionByName(pooled_cutoffs, allowMissingColumns=True)


def apply_cutoffs(
    statistics: DataFrame, cutoffs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Add ``base_failed``, ``kept`` and the names of the ``failed_rules`` to the statistics.

    Null and unknown strata use the pooled cutoffs. A signal that equals its cutoff passes.
    """
    strata = (
        cutoffs.filter("stratum IS NOT NULL")
        .select("stratum", "stratum_number")
        .distinct()
    )
    limits = (
        cutoffs.filter("rule IS NOT NULL")
        .groupBy("stratum_number")
        .agg(map_from_entries(collect_list(struct("rule", "step"))).alias("limits"))
    )
    violations = (when(r.step() > col("limits")[r.name], r.name) for r in policy.rules)
    failed_rules = array_compact(array(*violations))
    return (
        _with_stratum_number(statistics, strata)
        .join(broadcast(limits), "stratum_number", "left")
        .select(
            *statistics.columns,
            _fails_base_rules(policy).alias("base_failed"),
            (~_fails_base_rules(policy) & (size(failed_rules) == 0)).alias("kept"),
            failed_rules.alias("failed_rules"),
        )
    )


def judge(
    docs: DataFrame,
    labels: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
    stratum_col: str = "lang",
) -> DataFrame:
    """Compute statistics for ``docs`` in one pass, calibrate on ``labels``, and apply the cutoffs.

    Every row is evaluated, including duplicates and rows with a null id. Extra columns are ignored.
    Null and empty texts fail the base rules. Without labels only the base rules apply, and empty
    input returns no rows.

    If the pool of null and rare strata has no certified cutoff, it falls back to the most lenient
    cutoffs of the other strata. These reject none of its documents labelled good, but the false
    rejection bound is not guaranteed for it.
    """
    statistics = materialize(text_statistics(docs, stratum_col), "quality-statistics")
    histogram = _label_histogram(statistics, labels, policy)
    return apply_cutoffs(
        statistics,
        _fill_pooled_cutoffs(_certify_cutoffs(histogram, policy), histogram),
        policy,
    )

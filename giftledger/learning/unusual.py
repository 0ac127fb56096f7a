"""Rank donor-years by anomaly score to detect structuring that fixed thresholds miss.

The model bins each signal and estimates the empirical upper-tail probability of each bin. A
donor-year's score is the sum of its surprisals, the negative logs of those probabilities (based on
ECOD: Li, Zhao, Hu, Botta, Ionescu and Chen, IEEE TKDE 2022). A donor who stays just under several
thresholds at once therefore still ranks high, and each score can be broken down by signal.
"""

from collections import defaultdict
from itertools import accumulate
from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, count_if, desc, trunc

from giftledger.functions import measures as m
from giftledger.operators import caps
from giftledger.operators.relational import null_safe_join
from giftledger.rules import CapRules
from giftledger.schemas import DONOR_KEY, PARTY, RECEIVED_DATE, RECIPIENT_ID, YEAR
from giftledger.sources.scratch import materialize
from giftledger.star import Star

SIGNALS = (
    caps.TOTAL,
    "contribution_count",
    "near_threshold_gifts",
    "busiest_week_gifts",
    "distinct_recipients",
    "distinct_parties",
)

# A near-threshold gift is below the disclosure threshold but at least this percentage of it.
NEAR_THRESHOLD_PERCENT = 90

# Bins (levels) are log-scaled, so even a 64-bit count needs at most 256 of them.
LEVELS_PER_DOUBLING = 4

_KEYS = (DONOR_KEY, YEAR)


def donor_year_signals(star: Star, rules: CapRules = CapRules()) -> DataFrame:
    """Compute ``SIGNALS`` for each donor-year and whether a fixed rule already flags it.

    Gifts are pre-aggregated by recipient and week before repartitioning by donor, to bound the
    rows a single donor sends to a task.
    """
    amount = col("monetary_amount")
    threshold = rules.disclosure_threshold
    is_near_threshold = (amount >= threshold * NEAR_THRESHOLD_PERCENT / 100) & (
        amount < threshold
    )
    weekly_df = (
        star.gifts(YEAR, PARTY)
        .groupBy(
            *_KEYS, RECIPIENT_ID, PARTY, trunc(RECEIVED_DATE, "week").alias("week")
        )
        .agg(
            F.sum(amount).alias("monetary_amount"),
            F.count("*").alias("gift_count"),
            F.count(amount).alias("monetary_count"),
            F.count(RECEIVED_DATE).alias("dated"),
            count_if(is_near_threshold).alias("near"),
        )
        .repartition(DONOR_KEY)
    )
    additive_columns = ("monetary_amount", "gift_count", "monetary_count", "near")
    per_party_df = (
        weekly_df.withColumn(
            "in_week", F.sum("dated").over(Window.partitionBy(*_KEYS, "week"))
        )
        .groupBy(*_KEYS, PARTY)
        .agg(
            *(F.sum(name).alias(name) for name in additive_columns),
            F.max("in_week").alias("in_week"),
            count_distinct(RECIPIENT_ID).alias("recipients"),
        )
    )
    totals_df = per_party_df.groupBy(*_KEYS).agg(
        m.total_monetary(caps.TOTAL),
        m.contribution_count(),
        m.avg_contribution("avg_contribution_amount"),
        F.sum("near").alias("near_threshold_gifts"),
        F.max("in_week").alias("busiest_week_gifts"),
        F.sum("recipients").alias("distinct_recipients"),
        F.count(PARTY).alias("distinct_parties"),
    )
    is_flagged = (col("cap_status") == caps.OVER_CAP) | col("is_structuring_pattern")
    return (
        star.with_donor(caps.with_giving_flags(totals_df, rules), "contributor_name")
        .withColumn("is_flagged_by_rules", is_flagged.eqNullSafe(True))
        .select(DONOR_KEY, "contributor_name", YEAR, *SIGNALS, "is_flagged_by_rules")
    )


def _log_level_sql(signal: str) -> str:
    return f"int({LEVELS_PER_DOUBLING} * log2(1 + greatest({signal}, 0)))"


def fit_surprisal_scores(signals_df: DataFrame) -> dict[str, list[float]]:
    """Return the surprisal (negative log upper-tail probability) of each bin of each signal."""
    binned_df = signals_df.selectExpr(
        *(f"{_log_level_sql(signal)} AS {signal}" for signal in SIGNALS)
    )
    histogram_df = (
        binned_df.unpivot([], None, "signal", "level")
        .groupBy("signal", "level")
        .count()
    )
    counts: dict[str, dict[int, int]] = defaultdict(dict)
    for signal, level, count in histogram_df.collect():
        counts[signal][level] = count

    surprisals = {}
    for signal in SIGNALS:
        bin_counts = counts[signal] or {0: 1}
        tail_counts = list(
            accumulate(
                bin_counts.get(level, 0) for level in range(max(bin_counts), -1, -1)
            )
        )
        surprisals[signal] = [
            log(tail_counts[-1] / count) for count in reversed(tail_counts)
        ]
    return surprisals


def score_donor_anomalies(star: Star, rules: CapRules = CapRules()) -> DataFrame:
    """Return each donor-year with its top contributing signal, anomaly score and rank in the year.

    Ties share a rank. Scores are rounded to three decimals and stay below 200 even for a trillion
    donor-years, which bounds their cardinality per year. Only distinct scores are sorted and
    broadcast.
    """
    signals_df = materialize(donor_year_signals(star, rules), "donor-year-signals")
    surprisal_exprs = {
        signal: f"array({', '.join(f'{value!r}D' for value in surprisals)})[{_log_level_sql(signal)}]"
        for signal, surprisals in fit_surprisal_scores(signals_df).items()
    }
    signal_structs = (
        f"struct({sql} AS size, '{name}' AS name)"
        for name, sql in surprisal_exprs.items()
    )
    scored_df = signals_df.selectExpr(
        "*",
        f"greatest({', '.join(signal_structs)}).name AS main_signal",
        f"round({' + '.join(surprisal_exprs.values())}, 3) AS anomaly_score",
    )
    rank_window = Window.partitionBy(YEAR).orderBy(desc("anomaly_score"))
    ranks_df = (
        scored_df.groupBy(YEAR, "anomaly_score")
        .count()
        .withColumn("rank_in_year", F.sum("count").over(rank_window) - col("count") + 1)
    )
    ranked_df = null_safe_join(scored_df, broadcast(ranks_df), [YEAR, "anomaly_score"])
    return ranked_df.select(*scored_df.columns, "rank_in_year")

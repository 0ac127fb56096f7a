"""Detect structuring (splitting a sum into many gifts) with a model trained on audit verdicts.

Structuring appears as gifts just under the disclosure threshold, or as a burst of gifts within a
few days. Recurring pledges and campaigns produce similar patterns, so the features also include
gift amounts and the intervals between gifts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    expr,
    isnotnull,
    struct,
    unix_date,
    when,
)

from giftledger.learning.forest import fit_forest
from giftledger.learning.unusual import NEAR_THRESHOLD_PERCENT
from giftledger.operators.relational import null_safe_join
from giftledger.rules import CapRules
from giftledger.schemas import DONOR_KEY, RECEIVED_DATE, RECIPIENT_ID, YEAR
from giftledger.sources.scratch import materialize
from giftledger.star import Star

BURST_DAYS = 7
HOLD_OUT_EVERY = 5

# SQL aggregate expressions over a donor-year's daily totals per recipient.
FEATURES = {
    "gifts": "sum(gifts)",
    "amount": "sum(amount)",
    "mean_gift": "try_divide(sum(amount), sum(gifts))",
    "recipients": f"size(collect_set({RECIPIENT_ID}))",
    "days_per_gift": "try_divide(max(day) - min(day), sum(gifts) - 1)",
    "near_gifts": "sum(near)",
    "near_share": "try_divide(sum(near), sum(gifts))",
    "near_spread": "max(highest_near) - min(lowest_near)",
    "near_recipients": f"size(collect_set(if(near > 0, {RECIPIENT_ID}, NULL)))",
    "days_per_near_gift": "try_divide(max(near_day) - min(near_day), sum(near) - 1)",
    "burst_gifts": "max(burst).gifts",
    "burst_amount": "max(burst).amount",
    "burst_mean_gift": "try_divide(max(burst).amount, max(burst).gifts)",
}


def donor_year_features(star: Star, rules: CapRules = CapRules()) -> DataFrame:
    """Compute ``FEATURES`` per donor-year from monetary gifts, filling undefined values with -1.

    Gifts are pre-aggregated by recipient and day to bound the rows a single donor sends to a task.
    """
    amount = col("monetary_amount")
    threshold = rules.disclosure_threshold
    positive_amount = when(amount > 0, amount)
    near_threshold_amount = when(
        (amount >= threshold * NEAR_THRESHOLD_PERCENT / 100) & (amount < threshold),
        amount,
    )
    burst_window = (
        Window.partitionBy(DONOR_KEY, YEAR)
        .orderBy("day")
        .rangeBetween(1 - BURST_DAYS, 0)
    )
    burst = struct(
        *(F.sum(name).over(burst_window).alias(name) for name in ("gifts", "amount"))
    )
    return (
        star.gifts(YEAR)
        .groupBy(DONOR_KEY, YEAR, RECIPIENT_ID, unix_date(RECEIVED_DATE).alias("day"))
        .agg(
            count(positive_amount).alias("gifts"),
            F.sum(positive_amount).cast("double").alias("amount"),
            count(near_threshold_amount).alias("near"),
            F.min(near_threshold_amount).alias("lowest_near"),
            F.max(near_threshold_amount).alias("highest_near"),
        )
        .withColumn("near_day", when(col("near") > 0, col("day")))
        .withColumn("burst", when(isnotnull("day"), burst))
        .groupBy(DONOR_KEY, YEAR)
        .agg(
            *(
                expr(f"coalesce(double({sql}), -1) AS {name}")
                for name, sql in FEATURES.items()
            )
        )
    )


def structuring_probabilities(
    star: Star,
    verdicts_df: DataFrame,
    rules: CapRules = CapRules(),
    hold_out_every: int = HOLD_OUT_EVERY,
) -> DataFrame:
    """Predict the structuring probability of every donor-year in ``star`` with a random forest.

    Labels are the majority vote of non-null verdicts; ties are excluded from training. One in
    ``hold_out_every`` donors is held out for evaluation. If the training set lacks either class,
    all rows get the same probability.
    """
    votes_df = verdicts_df.groupBy(DONOR_KEY, YEAR).agg(
        expr("avg(double(is_structuring)) AS vote")
    )
    joined_df = null_safe_join(
        donor_year_features(star, rules), votes_df, [DONOR_KEY, YEAR], "left"
    )
    features_df = materialize(joined_df, "structuring-features").withColumn(
        "is_held_out", crc32(DONOR_KEY) % hold_out_every == 0
    )
    train_df = features_df.filter("NOT is_held_out AND vote <> 0.5")
    forest = fit_forest(train_df, list(FEATURES), "vote > 0.5")
    probability_sql = forest.vote_share(f"struct({', '.join(FEATURES)})")
    scored_df = features_df.withColumn("structuring_probability", expr(probability_sql))
    return scored_df.select(DONOR_KEY, YEAR, "is_held_out", "structuring_probability")

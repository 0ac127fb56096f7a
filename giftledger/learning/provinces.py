"""Infer a donor's province from postal code and city, without external geographic data.

The model is a decision list. For each feature value, such as a city, it counts labeled donors by
province. Each donor is assigned the province of the matching rule with the highest confidence.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, struct

from giftledger.functions import addresses, names
from giftledger.functions.addresses import PROVINCE_CODES
from giftledger.functions.text import or_empty
from giftledger.operators.skew import skewed_join
from giftledger.schemas import DONOR_KEY
from giftledger.sources.scratch import materialize

# Donors whose key starts with one of these digits (about 3 in 16) are held out from training.
HELD_OUT_DIGITS = ("0", "1", "2")

# Pseudocount added to the confidence denominator so that rules with low support rank lower.
CONFIDENCE_SMOOTHING = 2

_FEATURE_NAMES = ("postal_zone", "sortation_area", "city")
_GLOBAL_FALLBACK = "everyone"


def _address_features() -> dict[str, Column]:
    """Return the Canadian postal zone (first letter), sortation area (first three) and city."""
    postal_code = addresses.normalize_postal_code(or_empty("contributor_postal_code"))
    values = (
        postal_code.substr(1, 1),
        postal_code.substr(1, 3),
        names.normalize_name("contributor_city"),
    )
    return dict(zip(_FEATURE_NAMES, values))


def learn_rules(train_df: DataFrame) -> DataFrame:
    """Return the most frequent province and its confidence per feature (``clue``) and ``value``."""
    return (
        train_df.withColumn(_GLOBAL_FALLBACK, lit(_GLOBAL_FALLBACK))
        .unpivot(
            "contributor_province", [*_FEATURE_NAMES, _GLOBAL_FALLBACK], "clue", "value"
        )
        .filter("value <> ''")
        .groupBy("clue", "value", "contributor_province")
        .count()
        .groupBy("clue", "value")
        .agg(
            struct(
                (F.max("count") / (F.sum("count") + CONFIDENCE_SMOOTHING)).alias(
                    "reliability"
                ),
                expr(
                    "max(struct(count, contributor_province)).contributor_province AS province"
                ),
            ).alias("rule")
        )
    )


def infer_provinces(
    donors_df: DataFrame, held_out_digits: Sequence[str] = HELD_OUT_DIGITS
) -> DataFrame:
    """Predict a province for donors without a valid one and for labeled, held-out donors."""
    is_labeled = or_empty("contributor_province").isin(*PROVINCE_CODES)
    is_held_out = is_labeled & col(DONOR_KEY).substr(1, 1).isin(*held_out_digits)
    features_df = donors_df.withColumns(
        {
            **_address_features(),
            "is_held_out": is_held_out,
            "is_example": is_labeled & ~is_held_out,
        }
    )
    rules_df = materialize(
        learn_rules(features_df.filter("is_example")), "province-rules"
    )
    fallback_row = rules_df.filter(col("clue") == _GLOBAL_FALLBACK).first()
    fallback_province = (
        fallback_row.rule.province if fallback_row else PROVINCE_CODES[0]
    )

    inference_df = features_df.filter("NOT is_example")
    for feature in _FEATURE_NAMES:
        lookup_df = rules_df.filter(col("clue") == feature).selectExpr(
            f"value AS {feature}", f"rule AS {feature}_rule"
        )
        inference_df = skewed_join(
            inference_df, lookup_df, [feature], DONOR_KEY, "left"
        )
    best_rule = greatest(*(f"{feature}_rule" for feature in _FEATURE_NAMES))
    prediction = coalesce(best_rule["province"], lit(fallback_province))
    return inference_df.select(
        DONOR_KEY, "is_held_out", prediction.alias("predicted_province")
    )

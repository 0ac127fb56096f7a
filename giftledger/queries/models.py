"""Queries that train a model on the tables and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from giftledger.learning import (
    matching,
    provinces,
    repeat_giving,
    segments,
    structuring,
    unusual,
)
from giftledger.operators.reports import CURRENT_YEARS
from giftledger.sources.catalog import (
    AUDIT_VERDICTS,
    AUDITED_GIFTS,
    CONTRIBUTORS,
    DONOR_MATCH_LABELS,
)
from giftledger.star import Star


def learn_donor_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each labelled donor pair refers to the same person."""
    labelled_pairs = DONOR_MATCH_LABELS.read(spark, data_dir)
    return matching.match_probabilities(
        labelled_pairs, CONTRIBUTORS.read(spark, data_dir)
    )


def learn_donor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each donor to one of five segments."""
    return segments.donor_segments(Star.read(spark, data_dir))


def learn_repeat_giving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the repeat-giving probability for each donor in the last complete fiscal year."""
    return repeat_giving.repeat_probabilities(
        Star.read(spark, data_dir), CURRENT_YEARS[0]
    )


def learn_missing_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict provinces for donors missing one and for a holdout set with known provinces."""
    return provinces.infer_provinces(CONTRIBUTORS.read(spark, data_dir))


def learn_unusual_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all donor-years by an anomaly score based on amounts, timing and recipients."""
    return unusual.score_donor_anomalies(Star.read(spark, data_dir))


def predict_structuring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on audit verdicts and predict the structuring probability per audited donor-year."""
    audited_star = Star.read(spark, data_dir).with_gifts(
        AUDITED_GIFTS.read(spark, data_dir)
    )
    return structuring.structuring_probabilities(
        audited_star, AUDIT_VERDICTS.read(spark, data_dir)
    )

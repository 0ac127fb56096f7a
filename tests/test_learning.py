"""Tests that models are accurate on held-out data and free of data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from giftledger import Star
from giftledger.functions.addresses import PROVINCE_CODES
from giftledger.learning import (
    matching,
    provinces,
    repeat_giving,
    segments,
    structuring,
    unusual,
)
from giftledger.queries import models
from giftledger.sources.catalog import AUDIT_VERDICTS, CONTRIBUTORS, DONOR_MATCH_LABELS
from tests.support import collect_by_key, make_donor, frame, make_gift, make_star

DONOR_KEY = "contributor_key"


def to_pandas(df):
    return df.toArrow().to_pandas()


def area_under_roc(labels, scores):
    labels = np.asarray(labels, dtype=bool)
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (
        pd.Series(scores).rank().to_numpy()[labels].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)


def test_matching_is_accurate_and_symmetric_without_label_leakage(spark, sample_dir):
    pairs_df = DONOR_MATCH_LABELS.read(spark, sample_dir)
    scores_df = models.learn_donor_matching(spark, sample_dir)
    eval_pdf = to_pandas(
        scores_df.join(pairs_df, "pair_id").where("is_held_out").dropna()
    )
    assert area_under_roc(eval_pdf.same_person, eval_pdf.match_probability) > 0.9

    perturbed_df = pairs_df.selectExpr(
        "pair_id",
        "right_key AS left_key",
        "left_key AS right_key",
        "if(pair_id % 5 = 0, NOT same_person, same_person) AS same_person",
    )
    rescored_df = matching.match_probabilities(
        perturbed_df, CONTRIBUTORS.read(spark, sample_dir)
    )
    expected = collect_by_key(scores_df, "pair_id", "match_probability")
    assert collect_by_key(rescored_df, "pair_id", "match_probability") == pytest.approx(
        expected, abs=1e-6
    )


def test_repeat_giving_is_predictive_without_temporal_leakage(spark, sample_dir):
    scores_df = models.learn_repeat_giving(spark, sample_dir)
    eval_pdf = to_pandas(scores_df)
    assert area_under_roc(eval_pdf.gave_again, eval_pdf.repeat_probability) > 0.68

    historical_star = Star.read(spark, sample_dir).for_years(range(2000, 2026))
    rescored_df = repeat_giving.repeat_probabilities(historical_star, 2025)
    expected = collect_by_key(scores_df, DONOR_KEY, "repeat_probability")
    assert collect_by_key(
        rescored_df, DONOR_KEY, "repeat_probability"
    ) == pytest.approx(expected, abs=1e-6)
    assert rescored_df.where("gave_again").isEmpty()


def test_province_inference_is_accurate_without_label_leakage(spark, sample_dir):
    donors_df = CONTRIBUTORS.read(spark, sample_dir)
    predictions_df = models.learn_missing_province(spark, sample_dir)
    with_postal_code_df = donors_df.where("contributor_postal_code <> ''")
    eval_pdf = to_pandas(
        predictions_df.where("is_held_out").join(with_postal_code_df, DONOR_KEY)
    )
    assert (eval_pdf.predicted_province == eval_pdf.contributor_province).mean() > 0.95

    is_held_out = col(DONOR_KEY).rlike("^[012]") & col("contributor_province").isin(
        *PROVINCE_CODES
    )
    perturbed_province = when(is_held_out, "YT").otherwise(col("contributor_province"))
    rescored_df = provinces.infer_provinces(
        donors_df.withColumn("contributor_province", perturbed_province)
    )
    assert collect_by_key(
        rescored_df, DONOR_KEY, "predicted_province"
    ) == collect_by_key(predictions_df, DONOR_KEY, "predicted_province")


def test_five_segments_explain_most_of_the_variance(spark, sample_dir):
    segments_pdf = to_pandas(models.learn_donor_segments(spark, sample_dir))
    feature_cols = ["contribution_count", "total_amount", "distinct_recipients"]
    log_features = np.log1p(segments_pdf[feature_cols].astype(float).clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = scaled_features - scaled_features.groupby(
        segments_pdf.segment
    ).transform("mean")
    assert set(segments_pdf.segment) == set(range(5))
    assert segments_pdf.groupby(feature_cols).segment.nunique().max() == 1
    assert (residuals**2).sum().sum() < 0.3 * (scaled_features**2).sum().sum()


@pytest.mark.parametrize(
    "amounts, expected",
    [
        ([], []),
        ([5, 5], [0, 0]),
        ([900, 5, 5], [1, 0, 0]),
        ([-3, -2, 0, 9], [0, 0, 0, 1]),
    ],
)
def test_segmentation_handles_fewer_distinct_points_than_clusters(
    spark, amounts, expected
):
    star = make_star(
        spark, [make_gift(str(i), amount) for i, amount in enumerate(amounts)]
    )
    segment_by_donor = collect_by_key(
        segments.donor_segments(star), DONOR_KEY, "segment"
    )
    assert [segment_by_donor[key] for key in sorted(segment_by_donor)] == expected


def test_small_input_uses_parallel_kmeans_initialization(spark, monkeypatch):
    init_modes = set()
    original_fit = segments.KMeans.fit

    def fit_spy(kmeans, features_df):
        init_modes.add(kmeans.getInitMode())
        return original_fit(kmeans, features_df)

    monkeypatch.setattr(segments.KMeans, "fit", fit_spy)
    amounts = ["1", "1.01", "1.02", "50", "50.01", "90000"]
    star = make_star(spark, [make_gift(amount, amount) for amount in amounts])
    assert set(
        collect_by_key(segments.donor_segments(star), DONOR_KEY, "segment").values()
    ) == set(range(5))
    assert init_modes == {"k-means||"}


def test_detects_structuring_among_held_out_donors(spark, sample_dir):
    verdicts_df = AUDIT_VERDICTS.read(spark, sample_dir).dropna()
    scores_df = models.predict_structuring(spark, sample_dir).where("is_held_out")
    eval_pdf = to_pandas(scores_df.join(verdicts_df, [DONOR_KEY, "fiscal_year"]))
    assert (
        area_under_roc(eval_pdf.is_structuring, eval_pdf.structuring_probability) > 0.9
    )


def test_structuring_probability_defaults_to_half_without_labels(spark):
    gift_with_nulls = make_gift("a", None, year=None, contribution_received_date=None)
    star = make_star(spark, [gift_with_nulls, make_gift("b", 5)])
    scores_df = structuring.structuring_probabilities(
        star, frame(spark, AUDIT_VERDICTS.schema, [])
    )
    assert collect_by_key(scores_df, DONOR_KEY, "structuring_probability") == {
        "a": 0.5,
        "b": 0.5,
    }


def test_structuring_missed_by_rules_has_highest_anomaly_score(spark):
    normal_gifts = [make_gift(f"d{i}", 20 + i % 7 * 500) for i in range(300)]
    structured_gifts = [make_gift("slicer", "199", to=1 + i % 5) for i in range(9)]
    ranked_df = unusual.score_donor_anomalies(
        make_star(spark, normal_gifts + structured_gifts)
    )
    assert ranked_df.count() == 301
    assert collect_by_key(
        ranked_df.where("rank_in_year = 1"), DONOR_KEY, "is_flagged_by_rules"
    ) == {"slicer": False}


def test_models_return_fallback_predictions_without_training_data(spark):
    donors_df = frame(spark, CONTRIBUTORS.schema, [make_donor("a")])
    pairs_df = frame(spark, DONOR_MATCH_LABELS.schema, [(1, "a", "unknown", None)])
    assert matching.match_probabilities(pairs_df, donors_df).collect() == [
        (1, False, 0.5)
    ]
    assert (
        provinces.infer_provinces(donors_df).first().predicted_province
        in PROVINCE_CODES
    )


@pytest.mark.parametrize(
    "query, is_valid",
    [
        (models.learn_donor_matching, "match_probability BETWEEN 0 AND 1"),
        (models.learn_repeat_giving, "repeat_probability BETWEEN 0 AND 1"),
        (models.learn_donor_segments, "segment BETWEEN 0 AND 4"),
        (models.learn_missing_province, f"predicted_province IN {PROVINCE_CODES}"),
        (models.learn_unusual_donors, "anomaly_score >= 0 AND rank_in_year >= 1"),
    ],
)
def test_predictions_are_valid_for_all_edge_case_rows(
    spark, awkward_dir, query, is_valid
):
    assert query(spark, awkward_dir).selectExpr(is_valid).distinct().collect() == [
        (True,)
    ]

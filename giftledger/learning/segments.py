"""Segment donors by gift count, total amount and number of distinct recipients."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from giftledger.functions import measures as m
from giftledger.schemas import DONOR_KEY, RECIPIENT_ID
from giftledger.sources.scratch import materialize, temporary_folder
from giftledger.star import Star

SEGMENTS = 5

# k-means can converge to a poor local optimum. Try up to STARTS seeds, stopping once no cluster
# is empty and the within-cluster fraction of the variance is at most ACCEPTABLE_VARIANCE.
STARTS = 5
ACCEPTABLE_VARIANCE = 0.35

_METRIC_COLUMNS = ("contribution_count", "total_amount", "distinct_recipients")


def compute_donor_metrics(star: Star) -> DataFrame:
    """Aggregate each donor's gift count, total amount and distinct recipients across all years."""
    return (
        star.giving()
        .groupBy(DONOR_KEY)
        .agg(
            m.contribution_count(),
            m.total_amount(),
            count_distinct(RECIPIENT_ID).alias("distinct_recipients"),
        )
    )


def _standardize_features(metrics_df: DataFrame) -> tuple[Column, float]:
    """Return an array column of z-scored log metrics and their total sum of squares."""
    log_exprs = [f"ln(1 + greatest({name}, 0))" for name in _METRIC_COLUMNS]
    num_donors, *moments = metrics_df.selectExpr(
        "count(*)", *(f"struct(avg({expr}), stddev_pop({expr}))" for expr in log_exprs)
    ).first()
    scaled_exprs = [
        f"({expr} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for expr, (mean, stddev) in zip(log_exprs, moments)
    ]
    num_nonconstant = sum(1 for _, stddev in moments if stddev)
    return F.expr(f"array({', '.join(scaled_exprs)})"), float(
        num_donors * num_nonconstant
    )


def _fit_centroids(
    points_df: DataFrame, k: int, total_sum_squares: float
) -> list[list[float]]:
    """Fit k-means on distinct, weighted points and return the centroids of the best run."""
    if points_df.count() <= k:
        return [row.point.toArray().tolist() for row in points_df.collect()]
    # Each k-means|| init step samples new points, so k steps find k centroids even on small inputs.
    kmeans = KMeans(k=k, featuresCol="point", weightCol="count", initSteps=k, tol=0.01)
    runs = []
    for seed in range(STARTS):
        model = kmeans.setSeed(seed).fit(points_df)
        num_empty = model.summary.clusterSizes.count(0)
        cost = model.summary.trainingCost
        runs.append(
            (
                num_empty,
                cost,
                [centroid.tolist() for centroid in model.clusterCenters()],
            )
        )
        if not num_empty and cost <= ACCEPTABLE_VARIANCE * total_sum_squares:
            break
    return min(runs)[-1]


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = ", ".join(
        " + ".join(
            f"pow(point[{axis}] - {value!r}D, 2)" for axis, value in enumerate(centroid)
        )
        for centroid in centroids
    )
    return F.expr(
        f"int(array_position(array({distances}), array_min(array({distances})))) - 1"
    )


def donor_segments(star: Star, k: int = SEGMENTS) -> DataFrame:
    """Return each donor's metrics and k-means ``segment``, numbered from 0 (least active).

    Donors with identical metrics are grouped into one weighted point to reduce clustering cost.
    """
    metrics_df = materialize(compute_donor_metrics(star), "donor-figures")
    point, total_sum_squares = _standardize_features(metrics_df)
    if not total_sum_squares:
        return metrics_df.withColumn("segment", lit(0))

    with temporary_folder(metrics_df.sparkSession, "segments") as temp_dir:
        weighted_df = materialize(
            metrics_df.groupBy(point.alias("point")).count(), "points", temp_dir
        )
        points_df = weighted_df.withColumn("point", array_to_vector("point"))
        centroids = sorted(_fit_centroids(points_df, k, total_sum_squares), key=sum)
    return (
        metrics_df.withColumn("point", point)
        .withColumn("segment", _nearest_centroid(centroids))
        .drop("point")
    )

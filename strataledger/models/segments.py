"""Segment units by payment behaviour using k-means clustering."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
)

from strataledger.session import run_concurrently, materialize

NUM_SEGMENTS = 4
MIN_BILLS = 6
# k-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 3

# Maps each feature, a share of the unit's bills, to the statuses that count towards it.
FEATURE_STATUSES = {
    "on_time_share": ("on_time",),
    "slow_share": ("grace", "late"),
    "unpaid_share": ("unpaid",),
}

Centroid = tuple[float, ...]


def build_payment_features(settled_bills: DataFrame) -> DataFrame:
    """Return status shares for units that have at least ``MIN_BILLS`` bills with an amount due."""
    share_cols = (
        (count_if(col("status").isin(*statuses)) / count("*")).alias(name)
        for name, statuses in FEATURE_STATUSES.items()
    )
    features_df = (
        settled_bills.filter("total > 0")
        .groupBy("unit_id")
        .agg(count("*").alias("bills"), *share_cols)
    )
    return features_df.filter(f"bills >= {MIN_BILLS}").drop("bills")


def segment_units(
    features_df: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Add each unit's ``segment``, numbered in descending order of on-time share.

    Shares are fractions of a few dozen bills, so there are few distinct feature vectors regardless
    of the number of units. Only the distinct vectors are clustered, weighted by unit count.
    """
    features_df = materialize(features_df)
    centroids = _fit_centroids(
        materialize(features_df.groupBy(*FEATURE_STATUSES).count()), num_segments
    )
    distances = _squared_distances(sorted(centroids, reverse=True))
    nearest_idx = array_position(distances, array_min(distances)) - 1
    return features_df.withColumn("segment", nearest_idx.cast("int"))


def _fit_centroids(points: DataFrame, num_segments: int) -> list[Centroid]:
    """Fit ``num_segments`` centroids with no empty clusters, or one per point if there are fewer."""
    sample_points = points.select(*FEATURE_STATUSES).take(num_segments + 1)
    if len(sample_points) <= num_segments:
        return [tuple(point) for point in sample_points]
    vectors = points.withColumn("features", array_to_vector(array(*FEATURE_STATUSES)))
    estimators = (
        KMeans(k=num_segments, weightCol="count", seed=seed)
        for seed in range(NUM_INITIALIZATIONS)
    )
    models = run_concurrently(
        points.sparkSession,
        [partial(estimator.fit, vectors) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    clusters = zip(best_model.clusterCenters(), best_model.summary.clusterSizes)
    centroids = [tuple(map(float, centroid)) for centroid, size in clusters if size]
    while len(centroids) < num_segments:
        farthest_points = points.orderBy(
            array_min(_squared_distances(centroids)).desc(), *FEATURE_STATUSES
        )
        centroids.append(tuple(farthest_points.select(*FEATURE_STATUSES).first()))
    return centroids


def _squared_distances(centroids: list[Centroid]) -> Column:
    """Return an array column of the squared Euclidean distances from a row to each centroid."""
    distance_exprs = (
        " + ".join(
            f"pow({name} - {coordinate!r}D, 2)"
            for name, coordinate in zip(FEATURE_STATUSES, centroid)
        )
        for centroid in centroids
    )
    return expr(f"CAST(array({', '.join(distance_exprs)}) AS array<double>)")


def summarize_segments(segmented_units: DataFrame) -> DataFrame:
    """Return the unit count and mean feature values for each segment."""
    return segmented_units.groupBy("segment").agg(
        count("*").alias("units"), *(avg(name).alias(name) for name in FEATURE_STATUSES)
    )

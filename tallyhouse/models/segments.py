"""Cluster paying learners by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics.learners import compute_learner_rfm
from tallyhouse.sources.warehouse import Source

_RFM_COLUMNS = ("recency_days", "frequency", "monetary")
_MAX_ITERATIONS = 50

# Convergence threshold in standard deviations: training stops when no centroid moves farther than this.
_TOLERANCE = 0.01

type Point = list[float]


def learner_segments(
    spark: SparkSession, source: Source, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each paying learner a k-means `segment`, numbered in ascending order of spend.

    The RFM features are heavy-tailed, so they are log-transformed and standardized before computing distances.
    """
    learners = compute_learner_rfm(spark, source)
    points = learners.withColumn("point", _standardize_features(learners))
    centroids = sorted(
        _fit_centroids(points, segments, seed), key=lambda centroid: centroid[::-1]
    )
    segment = (
        _nearest_centroid(centroids).getField("segment") if centroids else F.lit(0)
    )
    return points.select(*learners.columns, segment.alias("segment"))


def _standardize_features(learners: DataFrame) -> Column:
    log_features = [F.log1p(column) for column in _RFM_COLUMNS]
    stats = learners.agg(
        *(
            F.struct(
                F.avg(feature), F.stddev_pop(feature), F.min(feature) < F.max(feature)
            )
            for feature in log_features
        )
    ).first()
    return F.array(
        *(
            (feature - mean) / stddev if has_variance else F.lit(0.0)
            for feature, (mean, stddev, has_variance) in zip(
                log_features, stats, strict=True
            )
        )
    )


def _fit_centroids(points: DataFrame, k: int, seed: int) -> list[Point]:
    """Return the centroids of `k` non-empty clusters, or the distinct points if there are at most `k` of them."""
    distinct_rows = points.select("point").distinct().limit(k + 1).collect()
    if len(distinct_rows) <= k:
        return [row.point for row in distinct_rows]

    model = KMeans(k=k, seed=seed, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE).fit(
        points.select(array_to_vector(F.col("point")).alias("features"))
    )
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    # k-means can produce empty clusters. Reseed each one with the point farthest from its nearest centroid.
    while True:
        assignments = points.withColumn("nearest", _nearest_centroid(centroids))
        farthest_by_segment = dict(
            assignments.groupBy("nearest.segment")
            .agg(F.max(F.struct("nearest.distance", "point")))
            .collect()
        )
        centroids = [centroids[segment] for segment in sorted(farthest_by_segment)]
        if len(centroids) == k:
            return centroids
        centroids.append(max(farthest_by_segment.values()).point)


def _nearest_centroid(centroids: list[Point]) -> Column:
    def squared_distance(centroid: Point) -> Column:
        return sum(
            (F.col("point")[axis] - value) ** 2 for axis, value in enumerate(centroid)
        )

    candidates = [
        F.struct(
            squared_distance(centroid).alias("distance"),
            F.lit(segment).alias("segment"),
        )
        for segment, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(*candidates))

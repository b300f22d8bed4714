"""Segment tickers by volatility and liquidity using k-means clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.series import TICKER
from marketbars.operators.indicators import daily_return
from marketbars.settings import MIN_OBSERVATIONS

PROFILE_FEATURES = ("typical_move", "liquidity")
NUM_SEGMENTS = 4

_CENTROID_SCHEMA = "segment int, feature string, centre double, scale double"
_MAX_ATTEMPTS = 6


def build_ticker_profiles(bars: DataFrame) -> DataFrame:
    """Return the median absolute return and mean log turnover of each ticker with enough observations."""
    abs_returns = bars.withColumn("move", F.abs(daily_return(TICKER.previous("close"))))
    turnover = F.greatest(F.col("close") * F.col("volume"), F.lit(0.0))
    profiles = abs_returns.groupBy("ticker").agg(
        F.count("move").alias("returns"),
        F.median("move").alias("typical_move"),
        F.avg(F.log1p(turnover)).alias("liquidity"),
    )
    return profiles.filter(F.col("returns") >= MIN_OBSERVATIONS).drop("returns")


def fit_centroids(
    points: DataFrame, features: Sequence[str], segments: int
) -> DataFrame:
    """Fit k-means on standardized features and return the centroids, one row per segment and feature.

    ``centre`` is in the feature's original units, and ``scale`` is the divisor used to standardize it.
    Segments are numbered in sorted centroid order. ``points`` is scanned several times.
    """
    stddev_exprs = [
        F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in features
    ]
    scales = [stddev or 1.0 for stddev in points.agg(*stddev_exprs).first()]
    scaled = F.array(*[F.col(name) / scale for name, scale in zip(features, scales)])
    num_clusters = points.select(*features).distinct().limit(segments).count()
    if num_clusters > 1:
        centroids = _fit_kmeans(
            points.select(array_to_vector(scaled).alias("features")), num_clusters
        )
    else:
        centroids = [row[0] for row in points.select(scaled).take(num_clusters)]
    rows = [
        F.struct(F.lit(segment), F.lit(name), F.lit(float(value * scale)), F.lit(scale))
        for segment, centroid in enumerate(sorted(centroids))
        for name, value, scale in zip(features, centroid, scales)
    ]
    centroid_array = F.array(*rows).cast(f"array<struct<{_CENTROID_SCHEMA}>>")
    return points.sparkSession.range(1, numPartitions=1).select(
        F.inline(centroid_array)
    )


def nearest_segment(centroids: DataFrame) -> Column:
    """Return the segment whose centroid is nearest to each row's features."""
    distances: dict[int, Column] = {}
    for row in centroids.orderBy("segment", "feature").collect():
        difference = (F.col(row.feature) - row.centre) / row.scale
        distances[row.segment] = (
            distances.get(row.segment, 0.0) + difference * difference
        )
    if not distances:
        return F.lit(None).cast("int")
    candidates = [
        F.struct(distance.alias("distance"), F.lit(segment).alias("segment"))
        for segment, distance in distances.items()
    ]
    return F.array_min(F.array(*candidates))["segment"]


def _fit_kmeans(vectors: DataFrame, segments: int) -> list[list[float]]:
    """Fit k-means, retrying with a new seed and more steps if random initialization leaves a cluster empty."""
    for attempt in range(_MAX_ATTEMPTS):
        model = KMeans(
            k=segments,
            seed=attempt,
            initSteps=2 ** (attempt + 1),
            maxIter=200,
            tol=1e-3,
        ).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == segments:
            return [list(centroid) for centroid in model.clusterCenters()]
    raise ArithmeticError(
        f"k-means left one of {segments} segments empty in each of {_MAX_ATTEMPTS} attempts"
    )

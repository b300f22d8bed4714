"""Detect calm and turbulent market regimes from daily returns, breadth and volume."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.series import MARKET
from marketbars.learning.segments import fit_centroids
from marketbars.operators.indicators import is_heavy_volume

REGIME_FEATURES = ("mean_move", "market_move", "one_sidedness", "heavy_volume_share")
VOLATILITY_FEATURES = REGIME_FEATURES[:2]
SMOOTHING_SESSIONS = 10
MIN_VOLATILITY_RATIO = 1.2
# In standard errors; the false positive rate under constant volatility is about 1 in 300.
MIN_CLUSTERING_Z_SCORE = 3.0

# Clip returns to this percentage so that splits and bad ticks are not mistaken for turbulence.
_MAX_MOVE = 10.0
# A day within this margin of the midpoint between the centroids keeps the previous day's regime.
_HYSTERESIS_MARGIN = 0.1


def compute_regime_features(enriched: DataFrame) -> DataFrame:
    """Compute ``REGIME_FEATURES`` for each date, smoothed with a trailing moving average.

    The features are the mean absolute return across tickers, the absolute mean return, the absolute net
    share of advancers over decliners, and the share of tickers with heavy volume. Unsmoothed values of the
    first two are also returned, with the prefix ``day_``.
    """
    daily_return = F.col("daily_return")
    clipped_return = F.when(
        F.abs(daily_return) > _MAX_MOVE, F.signum(daily_return) * _MAX_MOVE
    ).otherwise(daily_return)
    daily_stats = enriched.groupBy("date").agg(
        F.avg(F.abs(clipped_return)).alias("mean_move"),
        F.abs(F.avg(clipped_return)).alias("market_move"),
        F.abs(F.avg(F.signum(clipped_return))).alias("one_sidedness"),
        F.avg(is_heavy_volume().cast("double")).alias("heavy_volume_share"),
    )
    smoothed = {
        name: F.avg(name).over(MARKET.last(SMOOTHING_SESSIONS))
        for name in REGIME_FEATURES
    }
    return daily_stats.withColumns(
        {f"day_{name}": F.col(name) for name in VOLATILITY_FEATURES}
    ).withColumns(smoothed)


def train_regime_model(features: DataFrame) -> DataFrame:
    """Fit two centroids, with segment 1 as the turbulent regime, or one if there are no distinct regimes.

    Any series can be split into two clusters, so two regimes are accepted only if volatility clustering is significant
    and the centroids' volatility differs by at least ``MIN_VOLATILITY_RATIO``. The smoothing warm-up period is excluded.
    """
    training_df = (
        features.withColumn("session", MARKET.bar_number())
        .filter(F.col("session") > SMOOTHING_SESSIONS)
        .dropna()
    )
    if significant_features := [
        name
        for name in VOLATILITY_FEATURES
        if _variance_ratio_z_score(training_df, name) >= MIN_CLUSTERING_Z_SCORE
    ]:
        centroids = fit_centroids(training_df, REGIME_FEATURES, segments=2)
        centroid_values = {
            (row.feature, row.segment): row.centre for row in centroids.collect()
        }
        if any(
            centroid_values[name, 1] >= MIN_VOLATILITY_RATIO * centroid_values[name, 0]
            for name in significant_features
        ):
            return centroids
    return fit_centroids(training_df, REGIME_FEATURES, segments=1)


def label_regimes(centroids: DataFrame, features: DataFrame) -> DataFrame:
    """Label each date with its ``regime``, the regime's start date and the ``turbulence`` score.

    Turbulence is 0 at the calm centroid and 1 at the turbulent one. The initial regime is calm. To prevent flapping,
    it switches only when the score over a full smoothing window crosses the midpoint by more than the hysteresis margin.
    """
    midpoint_offset = F.col("turbulence") - 0.5
    is_decisive = (F.abs(midpoint_offset) > _HYSTERESIS_MARGIN) & (
        MARKET.bar_number() >= SMOOTHING_SESSIONS
    )
    is_turbulent = F.last("verdict", ignorenulls=True).over(MARKET.so_far)
    return (
        features.withColumn("turbulence", _turbulence_score(centroids))
        .withColumn("verdict", F.when(is_decisive, midpoint_offset > 0))
        .withColumn("regime", F.when(is_turbulent, "turbulent").otherwise("calm"))
        .withColumn(
            "changed_on",
            F.when(
                ~F.col("regime").eqNullSafe(MARKET.previous("regime")), F.col("date")
            ),
        )
        .select(
            "date",
            "regime",
            F.max("changed_on").over(MARKET.so_far).alias("phase_start"),
            "turbulence",
            *REGIME_FEATURES,
        )
    )


def _variance_ratio_z_score(features: DataFrame, name: str) -> float:
    """Return the Lo-MacKinlay variance ratio z-score for a feature, under the null hypothesis of independent days."""
    count, daily_variance, smoothed_variance = features.agg(
        F.count("*"), F.var_pop(f"day_{name}"), F.var_pop(name)
    ).first()
    span = SMOOTHING_SESSIONS
    if not daily_variance:
        return 0.0
    return (span * smoothed_variance / daily_variance - 1) / math.sqrt(
        2 * (2 * span - 1) * (span - 1) / (3 * span * count)
    )


def _turbulence_score(centroids: DataFrame) -> Column:
    """Project each day's features onto the line between the two centroids. Returns null unless there are two."""
    centroid_rows = centroids.orderBy("segment", "feature").collect()
    dot_product, squared_norm = F.lit(0.0), 0.0
    for calm, turbulent in zip(centroid_rows, centroid_rows[len(REGIME_FEATURES) :]):
        delta = (turbulent.centre - calm.centre) / calm.scale
        dot_product += (F.col(calm.feature) - calm.centre) / calm.scale * delta
        squared_norm += delta * delta
    return F.try_divide(dot_product, F.lit(squared_norm))

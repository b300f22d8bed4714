"""Anomaly detection for bad prices and volumes that fall below the jump threshold.

Features are normalized per ticker. The model is the mean and covariance of these features over
inlier bars, and a bar's score is its Mahalanobis distance from that distribution. The review threshold
is a fixed distance, so the number of flagged bars scales with the number of actual errors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from marketbars.functions.series import TICKER
from marketbars.operators.quality import flag_jumps
from marketbars.schemas import PRICES

ANOMALY_FEATURES = (
    "close_move",
    "close_spike",
    "opening_gap",
    "day_range",
    "outside_range",
    "volume_level",
)
REVIEW_THRESHOLD = 8.0

_NEIGHBOUR_BARS = 10
# Bounds that keep features finite for halted tickers and zero prices. Moves are in log units.
_MIN_PRICE = 1e-4
_MIN_TYPICAL_MOVE = 0.002
_MAX_TYPICAL_MOVE = 0.1
# Bars that reach this magnitude in any feature are excluded from training as outliers.
_INLIER_LIMIT = 8.0
# Added to the covariance diagonal, since ``outside_range`` has zero variance on valid bars.
_VARIANCE_FLOOR = 0.01


def compute_anomaly_features(bars: DataFrame) -> DataFrame:
    """Return ``ticker, date, is_jump`` and ``ANOMALY_FEATURES``, with price features scaled by the typical move."""
    log_prices = {name: F.log(F.greatest(name, F.lit(_MIN_PRICE))) for name in PRICES}
    log_volume = F.signum("volume") * F.log1p(F.abs(F.col("volume").cast("double")))
    open_, high, low, close = map(F.col, PRICES)
    centred_window = TICKER.by_date.rowsBetween(-_NEIGHBOUR_BARS, _NEIGHBOUR_BARS)
    with_moves = (
        flag_jumps(bars)
        .withColumns({**log_prices, "level": log_volume})
        .withColumns(
            {
                "move": close - TICKER.previous("close"),
                "next_move": TICKER.following("close") - close,
                "departure": _move_from_nearest_close(close),
                "gap": _move_from_nearest_close(open_),
                "surprise": F.col("level") - F.avg("level").over(centred_window),
            }
        )
    )
    move = F.col("move")
    next_move = F.col("next_move")
    volume_deviation = F.col("surprise")
    capped_move = F.when(move != 0, F.least(F.abs(move), F.lit(_MAX_TYPICAL_MOVE)))
    with_scales = with_moves.withColumns(
        {
            "usual_move": F.greatest(
                F.avg(capped_move).over(TICKER.whole), F.lit(_MIN_TYPICAL_MOVE)
            ),
            "usual_surprise": F.greatest(
                F.avg(F.abs(volume_deviation)).over(TICKER.whole), F.lit(0.1)
            ),
        }
    )
    price_features = {
        "close_move": F.col("departure"),
        "close_spike": F.when(
            move * next_move < 0,
            F.signum(move) * F.least(F.abs(move), F.abs(next_move)),
        ),
        "opening_gap": F.col("gap"),
        "day_range": high - low,
        "outside_range": F.greatest(
            F.greatest(open_, close) - high, low - F.least(open_, close), F.lit(0.0)
        ),
    }
    return with_scales.select(
        *("ticker", "date", "is_jump"),
        *[
            F.coalesce(value / F.col("usual_move"), F.lit(0.0)).alias(name)
            for name, value in price_features.items()
        ],
        (volume_deviation / F.col("usual_surprise")).alias("volume_level"),
    )


def train_anomaly_model(
    features: DataFrame, review_threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Fit the model and return it as a single row of ``mean``, ``covariance`` and the ``review_above`` threshold."""
    inliers = features.filter(F.greatest(*map(F.abs, ANOMALY_FEATURES)) < _INLIER_LIMIT)
    mean_products = [
        F.array(*[F.avg(F.col(x) * F.col(y)) for y in ANOMALY_FEATURES])
        for x in ANOMALY_FEATURES
    ]
    moments = inliers.agg(
        F.array(*map(F.avg, ANOMALY_FEATURES)), F.array(*mean_products)
    ).first()
    mean, second_moment = (
        np.nan_to_num(np.array(moment, dtype=float)) for moment in moments
    )
    covariance = (
        second_moment
        - np.outer(mean, mean)
        + _VARIANCE_FLOOR * np.eye(len(ANOMALY_FEATURES))
    )
    return features.sparkSession.range(1, numPartitions=1).select(
        F.lit(mean.tolist()).alias("mean"),
        F.lit(covariance.tolist()).alias("covariance"),
        F.lit(float(review_threshold)).alias("review_above"),
    )


def score_anomalies(model: DataFrame, features: DataFrame) -> DataFrame:
    """Return each bar's ``score``, ``review`` flag and ``reason`` (the feature with the largest absolute z-score)."""
    params: Row = model.first()
    mean = np.array(params["mean"])
    covariance = np.array(params["covariance"])
    z_scores = [
        F.struct(
            (F.abs(F.col(name) - float(feature_mean)) / float(stddev)).alias("size"),
            F.lit(name).alias("name"),
        )
        for name, feature_mean, stddev in zip(
            ANOMALY_FEATURES, mean, np.sqrt(np.diag(covariance))
        )
    ]
    scored = features.withColumns(
        {
            "score": _mahalanobis_distance(mean, covariance),
            "reason": F.greatest(*z_scores)["name"],
        }
    )
    needs_review = F.col("score") > F.lit(params["review_above"])
    return scored.select(
        "ticker", "date", "score", "reason", needs_review.alias("review"), "is_jump"
    )


def _move_from_nearest_close(price: Column) -> Column:
    """Return the change from the nearer of the previous two closes, to avoid flagging the bar after a bad tick."""
    lag1_diff, lag2_diff = (
        price - TICKER.previous("close", offset) for offset in (1, 2)
    )
    return F.when(F.abs(lag2_diff) < F.abs(lag1_diff), lag2_diff).otherwise(lag1_diff)


def _mahalanobis_distance(mean: np.ndarray, covariance: np.ndarray) -> Column:
    deviations = [
        F.col(name) - float(feature_mean)
        for name, feature_mean in zip(ANOMALY_FEATURES, mean)
    ]
    whitened = [
        sum(
            deviation * float(weight)
            for deviation, weight in zip(deviations, weights)
            if weight
        )
        for weights in np.tril(np.linalg.inv(np.linalg.cholesky(covariance)))
    ]
    return F.sqrt(sum(component * component for component in whitened))

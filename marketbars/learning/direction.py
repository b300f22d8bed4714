"""Predict the probability that a ticker's next close is higher, using one logistic regression for all tickers."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.numeric import relative_change
from marketbars.functions.series import TICKER
from marketbars.learning.models import feature_array, fit_logistic, probability
from marketbars.operators.indicators import enrich
from marketbars.settings import DEFAULTS

_REG_PARAM = 0.001


def direction_examples(bars: DataFrame) -> DataFrame:
    """Return ``ticker, date, features`` for every bar, plus ``next_date`` and ``went_up`` (null for the last bar).

    Features use only current and earlier bars, so there is no look-ahead bias.
    """
    daily_return = F.col("daily_return")
    enriched = enrich(bars).withColumns(
        {
            "share_up": F.avg((daily_return > 0).cast("double")).over(TICKER.so_far),
            "share_flat": F.avg((daily_return == 0).cast("double")).over(TICKER.so_far),
            "previous_return": TICKER.previous("daily_return"),
            "next_date": TICKER.following("date"),
            "went_up": TICKER.following("close") > F.col("close"),
        }
    )
    return enriched.select(
        "ticker", "date", feature_array(_feature_columns()), "next_date", "went_up"
    )


def train_direction_model(examples: DataFrame) -> LogisticRegressionModel:
    return fit_logistic(
        examples.filter(F.isnotnull("went_up")),
        "went_up",
        len(_feature_columns()),
        _REG_PARAM,
    )


def score_direction(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    return examples.select(
        "ticker", "date", "went_up", probability(model).alias("p_up")
    )


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions, scaled to roughly [-1, 1] so that a bad tick cannot dominate the fit."""
    return {
        "last_move": F.tanh(F.col("daily_return") / 3),
        "move_before": F.tanh(F.col("previous_return") / 3),
        "usually_rises": F.col("share_up") - 0.5,
        "often_unchanged": F.col("share_flat"),
        "trend": F.tanh(relative_change(DEFAULTS.short_sma, DEFAULTS.long_sma) * 10),
        "strength": F.col(DEFAULTS.rsi) / 50 - 1,
        "band_position": F.tanh(F.col("bb_pct") * 2 - 1),
        "volume": F.tanh(F.col("volume_ratio") - 1),
        "not_traded": F.col("volume") <= 0,
    }

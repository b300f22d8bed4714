"""Forecast each ticker's next volume with a single linear regression pooled across all tickers.

The model uses log volume relative to the ticker's own baseline, which puts thinly and heavily
traded tickers on the same scale.
"""

from __future__ import annotations

import math

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.numeric import percent_change
from marketbars.functions.series import TICKER
from marketbars.learning.models import (
    feature_array,
    linear_score,
    prepare_training_data,
)
from marketbars.operators.indicators import with_volume_ratio
from marketbars.settings import DEFAULTS

_BASELINE_BARS = 50
_RECENT_BARS = 5
_REG_PARAM = 1e-4
_MAX_LOG_VOLUME = math.log(2**63)


def volume_examples(bars: DataFrame) -> DataFrame:
    """Compute features for every bar, with ``next_date`` and ``next_volume`` where a next bar exists.

    Features use only the current and earlier bars, so there is no look-ahead bias.
    """
    recent_window = TICKER.last(_RECENT_BARS)
    is_idle = F.isnull("level").cast("double")
    log_volumes = with_volume_ratio(bars).withColumn(
        "level", F.when(F.col("volume") > 0, F.log1p("volume"))
    )
    enriched = log_volumes.withColumns(
        {
            "usual_level": F.coalesce(
                F.avg("level").over(TICKER.last(_BASELINE_BARS)), F.lit(0.0)
            ),
            "recent_level": F.avg("level").over(recent_window),
            "recently_idle": F.avg(is_idle).over(recent_window),
            "move": percent_change("close", TICKER.previous("close")),
            "next_date": TICKER.following("date"),
            "next_volume": TICKER.following("volume"),
        }
    )
    return enriched.select(
        "ticker",
        "date",
        DEFAULTS.volume_sma,
        "usual_level",
        feature_array(_feature_columns()),
        "next_date",
        "next_volume",
    )


def train_volume_model(examples: DataFrame) -> LinearRegressionModel:
    """Fit the regression with the normal equation solver, which needs only one pass over the examples."""
    label = F.log1p(F.greatest("next_volume", F.lit(0))) - F.col("usual_level")
    training_df = prepare_training_data(
        examples.filter(F.isnotnull("next_volume")),
        label,
        len(_feature_columns()),
        (-1.0, 1.0),
    )
    return LinearRegression(solver="normal", regParam=_REG_PARAM).fit(training_df)


def score_volume(model: LinearRegressionModel, examples: DataFrame) -> DataFrame:
    log_volume = F.least(
        F.greatest(F.col("usual_level") + linear_score(model), F.lit(0.0)),
        F.lit(_MAX_LOG_VOLUME),
    )
    return examples.select(
        "ticker",
        "date",
        "next_volume",
        DEFAULTS.volume_sma,
        F.expm1(log_volume).alias("forecast"),
    )


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions by name.

    Zero-volume features are scaled by the baseline, since log volume drops by that full amount on a day without trades.
    """
    baseline = F.col("usual_level")
    return {
        "today": F.col("level") - baseline,
        "this_week": F.col("recent_level") - baseline,
        "size_of_move": F.tanh(F.abs("move") / 5),
        "halted": F.when(F.isnull("level") & (F.col("move") == 0), baseline),
        "idle_this_week": F.col("recently_idle") * baseline,
    }

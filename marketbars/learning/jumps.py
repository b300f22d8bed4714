"""Distinguish splits from bad ticks and real moves using only bars, for jumps with no corporate action record yet.

A split appears at the open, has a near-integer ratio, persists, and moves volume in the opposite direction to price.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.series import TICKER
from marketbars.learning.models import feature_array, fit_logistic, probability
from marketbars.operators.quality import flag_jumps, with_splits_since_previous_bar

CONTEXT_BARS = 5

_REG_PARAM = 0.02


def build_jump_examples(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Return ``ticker, date, features, is_split`` for every jump. Corporate actions are used only for the label."""
    preceding_window = TICKER.before(CONTEXT_BARS)
    following_window = TICKER.after(CONTEXT_BARS)
    with_context = flag_jumps(
        bars.withColumn("level", F.log1p(F.greatest("volume", F.lit(0))))
    ).withColumns(
        {
            "prev_date": TICKER.previous("date"),
            "earlier_close": TICKER.previous("close", 2),
            "later_close": F.avg("close").over(following_window),
            "level_before": F.avg("level").over(preceding_window),
            "level_after": F.avg("level").over(following_window),
        }
    )
    jumps = with_context.filter("is_jump").select(
        "ticker", "date", "prev_date", feature_array(_feature_columns())
    )
    splits = (
        actions.filter(F.col("kind") == "split")
        .select("ticker", "ex_date", F.lit(1.0).alias("ratio"))
        .distinct()
    )
    labelled = with_splits_since_previous_bar(jumps, splits)
    return labelled.select(
        "ticker", "date", "features", F.isnotnull("split_ratio").alias("is_split")
    )


def train_jump_model(examples: DataFrame) -> LogisticRegressionModel:
    return fit_logistic(examples, "is_split", len(_feature_columns()), _REG_PARAM)


def score_jumps(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    return examples.select(
        "ticker", "date", "is_split", probability(model).alias("p_split")
    )


def _feature_columns() -> dict[str, Column]:
    def log_ratio(numerator: str, denominator: str) -> Column:
        return F.log(F.try_divide(numerator, denominator))

    log_return = log_ratio("close", "prev_close")

    def normalize_by_jump(move: Column) -> Column:
        return F.tanh(F.try_divide(move, log_return))

    gap_ratio = F.exp(F.abs(log_ratio("open", "prev_close")))
    return {
        "touches_zero": log_return.isNull(),
        "undone_later": normalize_by_jump(log_ratio("close", "later_close")),
        "undoes_earlier": normalize_by_jump(log_ratio("earlier_close", "prev_close")),
        "made_during_day": F.abs(normalize_by_jump(log_ratio("close", "open"))),
        "off_whole_ratio": F.tanh(
            F.abs(F.try_divide(F.rint(gap_ratio), gap_ratio) - 1) * 20
        ),
        "volume_follows_price": normalize_by_jump(
            F.col("level_after") - F.col("level_before")
        ),
        "volume_burst": F.tanh(F.col("level") - F.col("level_after")),
    }

"""Exponential moving averages (EMA) and Wilder's RSI, where each value depends on the previous one.

Window frames cannot express recursion, so Spark sorts each ticker's closes and pandas processes
them one Arrow batch at a time. Only the last row's state is carried between batches, which keeps
memory usage constant regardless of history length.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.series import TICKER
from marketbars.settings import DEFAULTS, IndicatorSettings


def compute_exponential_indicators(
    bars: DataFrame, settings: IndicatorSettings = DEFAULTS
) -> DataFrame:
    """Compute the short and long EMA and Wilder's RSI for every bar, without rounding."""
    ema_alphas = {
        f"ema_{span}": 2 / (span + 1)
        for span in (settings.short_window, settings.long_window)
    }
    change = F.col("change")
    gain = F.col("gain")
    loss = F.col("loss")
    input_df = bars.withColumn(
        "change", F.col("close") - TICKER.previous("close")
    ).select(
        "ticker",
        "date",
        *[F.col("close").alias(name) for name in ema_alphas],
        F.when(change < 0, 0.0).otherwise(change).alias("gain"),
        F.when(change > 0, 0.0).otherwise(-change).alias("loss"),
    )
    smoothed_df = apply_exponential_smoothing(
        input_df,
        {
            **ema_alphas,
            "gain": 1 / settings.rsi_window,
            "loss": 1 / settings.rsi_window,
        },
    )
    rsi = F.when(loss > 0, F.try_divide(100 * gain, gain + loss))
    return smoothed_df.select(
        "ticker", "date", *ema_alphas, rsi.alias(f"wilder_{settings.rsi}")
    )


def apply_exponential_smoothing(df: DataFrame, alphas: dict[str, float]) -> DataFrame:
    """Smooth each column in ``alphas`` per ticker as ``previous + alpha * (value - previous)``.

    Each series is seeded with its first non-null value.
    """

    def smooth_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carryover = []
        for batch in batches:
            pdf = pd.concat([*carryover, batch], ignore_index=True)
            grouped = pdf.groupby("ticker", sort=False)
            smoothed_cols = {
                name: grouped[name].ewm(alpha=alpha, adjust=False).mean().to_numpy()
                for name, alpha in alphas.items()
            }
            pdf = pdf.assign(**smoothed_cols)
            yield pdf.iloc[len(carryover) :]
            carryover = [pdf.tail(1)]

    # Pass dates as epoch days so pandas does not convert them to Python objects.
    sorted_df = (
        df.repartition("ticker")
        .sortWithinPartitions("ticker", "date")
        .withColumn("date", F.unix_date("date"))
    )
    return sorted_df.mapInPandas(smooth_batches, sorted_df.schema).withColumn(
        "date", F.date_from_unix_date("date")
    )

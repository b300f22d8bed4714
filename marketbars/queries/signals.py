"""Queries that detect and backtest trading signals in the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import signals
from marketbars.operators.indicators import enrich, with_rsi
from marketbars.sources.inputs import DataFolder


def cross_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every golden cross and death cross."""
    return signals.find_cross_signals(DataFolder(spark, data_dir).daily_bars())


def crossover_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buying at each golden cross and selling at the next death cross."""
    return signals.crossover_trades(DataFolder(spark, data_dir).daily_bars())


def crossover_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare nine pairs of moving average windows on each ticker's history."""
    return signals.crossover_window_sweep(DataFolder(spark, data_dir).daily_bars())


def band_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars where the close breaks out of its Bollinger Bands."""
    return signals.find_band_breakouts(enrich(DataFolder(spark, data_dir).daily_bars()))


def rsi_zone_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration and extreme RSI of each ticker's oversold and overbought episodes."""
    return signals.find_rsi_zone_episodes(
        with_rsi(DataFolder(spark, data_dir).daily_bars())
    )


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize 1-, 5- and 20-bar forward returns by signal type, with all bars as a baseline."""
    return signals.compute_signal_forward_returns(
        enrich(DataFolder(spark, data_dir).daily_bars())
    )

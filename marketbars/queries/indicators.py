"""Queries that compute technical indicators on the stored history, together or individually."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import exponential, indicators
from marketbars.operators.summaries import COVERAGE_COLUMNS, get_last_non_null_values
from marketbars.queries.defaults import SHORT_TERM_SETTINGS
from marketbars.schemas import CROSSES
from marketbars.settings import DEFAULTS, IndicatorSettings
from marketbars.sources.inputs import DataFolder


def enrich_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all fifteen indicator columns to the daily bars."""
    return indicators.enrich(DataFolder(spark, data_dir).daily_bars())


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the short and long simple moving averages of the close price."""
    bars = indicators.with_moving_averages(DataFolder(spark, data_dir).daily_bars())
    return bars.select("ticker", "date", "close", DEFAULTS.short_sma, DEFAULTS.long_sma)


def rsi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative strength index (RSI) and the oversold and overbought flags for each bar."""
    bars = indicators.with_rsi(DataFolder(spark, data_dir).daily_bars())
    return bars.select("ticker", "date", DEFAULTS.rsi, "rsi_oversold", "rsi_overbought")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's Bollinger bands and the position of its close relative to them."""
    bars = indicators.with_bands(DataFolder(spark, data_dir).daily_bars())
    return bars.select("ticker", "date", "bb_upper", "bb_mid", "bb_lower", "bb_pct")


def bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and cumulative percentage returns for each bar."""
    bars = indicators.with_returns(DataFolder(spark, data_dir).daily_bars())
    return bars.select("ticker", "date", "daily_return", "cumulative_return")


def volume_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each bar's volume to its moving average and flag abnormally high volume."""
    bars = indicators.with_volume_ratio(DataFolder(spark, data_dir).daily_bars())
    is_abnormal = indicators.is_heavy_volume().alias("abnormal")
    return bars.select(
        "ticker", "date", "volume", DEFAULTS.volume_sma, "volume_ratio", is_abnormal
    )


def custom_window_summary(
    spark: SparkSession,
    data_dir: str,
    settings: IndicatorSettings = SHORT_TERM_SETTINGS,
) -> DataFrame:
    """Return each ticker's latest indicators for custom window lengths, which are reflected in the column names."""
    enriched = indicators.enrich(DataFolder(spark, data_dir).daily_bars(), settings)
    summary_columns = [
        "close",
        settings.short_sma,
        settings.long_sma,
        settings.rsi,
        "bb_upper",
        "bb_lower",
        "bb_pct",
    ]
    return get_last_non_null_values(
        enriched, [*summary_columns, "volume_ratio", *CROSSES]
    ).drop(*COVERAGE_COLUMNS)


def exponential_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving averages and Wilder's RSI for each bar."""
    return exponential.compute_exponential_indicators(
        DataFolder(spark, data_dir).daily_bars()
    )

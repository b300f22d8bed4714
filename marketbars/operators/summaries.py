"""Per-ticker views of enriched bars: summary, snapshot, chart data, resampled bars and risk metrics."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.numeric import percent_change
from marketbars.functions.reshape import explode_rows
from marketbars.functions.series import TICKER, SeriesKey, date_if_valid, last_valid
from marketbars.functions.text import label
from marketbars.operators.indicators import daily_return
from marketbars.schemas import (
    CROSSES,
    VALUES,
    get_existing_columns,
    require_columns,
    rsi_column,
    get_windowed_columns,
)
from marketbars.settings import (
    DEFAULTS,
    PANEL_DAYS,
    SESSIONS_PER_YEAR,
    IndicatorSettings,
)

COVERAGE_COLUMNS = ("bars", "first_date", "last_date")


def get_last_non_null_values(
    bars: DataFrame, names: list[str], series: SeriesKey = TICKER
) -> DataFrame:
    """Return ``COVERAGE_COLUMNS`` and the last non-null value of each named column, per series.

    Values in the same row may therefore come from different dates.
    """
    coverage_aggs = (
        F.count("*").alias("bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return bars.groupBy(*series.keys).agg(*coverage_aggs, *map(last_valid, names))


def build_ticker_summary(
    enriched: DataFrame,
    settings: IndicatorSettings = DEFAULTS,
    series: SeriesKey = TICKER,
) -> DataFrame:
    """Return the last non-null values of the dashboard columns, including RSI, SMAs and crosses if present."""
    required = ["close", "daily_return", "cumulative_return", "volume", "volume_ratio"]
    optional = [settings.rsi, settings.short_sma, settings.long_sma, *CROSSES]
    return get_last_non_null_values(
        require_columns(enriched, required),
        required + get_existing_columns(enriched, optional),
        series,
    )


def latest_snapshot(enriched: DataFrame) -> DataFrame:
    """Return each ticker's latest non-null metrics and the number of days it lags the latest date overall.

    Returns, RSI (of any window length) and volume ratio are included if present.
    """
    rsi_cols = get_windowed_columns(enriched, "rsi")[:1]
    metric_cols = get_existing_columns(
        enriched,
        ["close", "daily_return", "cumulative_return", *rsi_cols, "volume_ratio"],
    )
    latest = enriched.groupBy("ticker").agg(
        F.max("date").alias("last_date"),
        *map(last_valid, metric_cols),
        *[F.max(date_if_valid(name)).alias("rsi_date") for name in rsi_cols],
    )
    days_behind = F.datediff(enriched.agg(F.max("date")).scalar(), "last_date")
    return latest.select(
        "ticker", "last_date", days_behind.alias("days_behind"), *latest.columns[2:]
    )


def rebase_prices(bars: DataFrame) -> DataFrame:
    """Rebase closing prices to 100 at each ticker's first bar."""
    rebased = F.try_divide("close", F.first("close").over(TICKER.so_far)) * 100
    return bars.select(
        "ticker", label("ticker").alias("label"), "date", rebased.alias("rebased")
    )


def filter_trailing_days(bars: DataFrame, days: int = PANEL_DAYS) -> DataFrame:
    """Keep the bars that are less than ``days`` calendar days older than their ticker's last bar."""
    age_days = F.datediff(F.max("date").over(TICKER.whole), "date")
    return bars.withColumn("_age", age_days).filter(F.col("_age") < days).drop("_age")


def get_panel_columns(enriched: DataFrame) -> list[str]:
    """Return the columns to plot: the close, any available moving averages and Bollinger bands, and the RSI."""
    band_cols = get_existing_columns(enriched, ["bb_upper", "bb_lower"])
    return [
        "close",
        *get_windowed_columns(enriched, "sma"),
        *band_cols,
        rsi_column(enriched) or DEFAULTS.rsi,
    ]


def indicator_panels(enriched: DataFrame, days: int = PANEL_DAYS) -> DataFrame:
    """Return each ticker's chart data: ``get_panel_columns`` and any RSI zone flags. Requires an RSI column."""
    panel_cols = [
        *get_panel_columns(enriched),
        *get_existing_columns(enriched, ["rsi_oversold", "rsi_overbought"]),
    ]
    recent = filter_trailing_days(require_columns(enriched, panel_cols), days)
    return recent.select("ticker", label("ticker").alias("label"), "date", *panel_cols)


def resample_bars(
    bars: DataFrame, grains: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Roll daily bars up to weeks, months, quarters or years, with each period's return."""
    periods = [
        {"grain": F.lit(grain), "period_start": F.trunc("date", grain)}
        for grain in grains
    ]
    resampled = (
        bars.select("ticker", "date", *VALUES, explode_rows(*periods))
        .groupBy("ticker", "grain", "period_start")
        .agg(
            F.min_by("open", "date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "date").alias("close"),
            F.try_sum("volume").alias("volume"),
            F.count("*").alias("bars"),
        )
    )
    period_return = percent_change(
        "close", SeriesKey(("ticker", "grain")).previous("close")
    )
    return (
        resampled.withColumn("date", F.col("period_start"))
        .withColumn("period_return", period_return)
        .drop("date")
    )


def risk_summary(bars: DataFrame) -> DataFrame:
    """Compute each ticker's annualized volatility, worst daily return and maximum drawdown.

    The drawdown is reported with its peak, trough and recovery dates.
    """
    close = F.col("close")
    peak = F.col("peak")
    trough = F.col("worst")
    with_peaks = bars.withColumns(
        {
            "daily_return": daily_return(TICKER.previous("close")),
            "peak": F.max("close").over(TICKER.so_far),
        }
    )
    is_new_peak = ~peak.eqNullSafe(TICKER.previous("peak"))
    drawdowns = with_peaks.withColumn(
        "peak_date", F.when(is_new_peak, F.col("date"))
    ).withColumns(
        {
            "peak_date": F.max("peak_date").over(TICKER.so_far),
            "drawdown": F.when(peak > 0, percent_change(close, peak)).otherwise(0.0),
        }
    )
    max_drawdown = F.min(F.struct("drawdown", "date", "peak", "peak_date")).over(
        TICKER.whole
    )
    has_drawdown = trough["drawdown"] < 0
    is_recovered = (
        has_drawdown & (F.col("date") > trough["date"]) & (close >= trough["peak"])
    )
    return (
        drawdowns.withColumn("worst", max_drawdown)
        .groupBy("ticker")
        .agg(
            (F.stddev_samp("daily_return") * math.sqrt(SESSIONS_PER_YEAR)).alias(
                "volatility"
            ),
            F.min("daily_return").alias("worst_return"),
            F.min("drawdown").alias("max_drawdown"),
            F.min(F.when(has_drawdown, trough["peak_date"])).alias("peak_date"),
            F.min(F.when(has_drawdown, trough["date"])).alias("trough_date"),
            F.min(F.when(is_recovered, F.col("date"))).alias("recovery_date"),
        )
    )

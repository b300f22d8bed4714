"""Technical indicators and signals on clean bars.

Each indicator is a list of steps, where a step is a set of columns that depend only on earlier steps.
``enrich`` applies the first step of every indicator together, then the second, and so on. All
fifteen columns therefore cost one shuffle, one sort and two window passes.
"""

from __future__ import annotations

from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.numeric import (
    growth_factor,
    null_to_false,
    percent_change,
    round_half_even,
)
from marketbars.functions.series import TICKER, SeriesKey
from marketbars.operators.keyed import top_n_per_key
from marketbars.schemas import SIGNALS
from marketbars.settings import DEFAULTS, HEAVY_VOLUME_RATIO, IndicatorSettings

# Columns prefixed with an underscore are temporary inputs to later steps.
ColumnSteps = list[dict[str, Column]]


def indicator_columns(settings: IndicatorSettings = DEFAULTS) -> list[str]:
    """Return the names of the columns that ``enrich`` adds, in stored order."""
    return [
        *(settings.short_sma, settings.long_sma, settings.rsi),
        *("bb_upper", "bb_mid", "bb_lower", "bb_pct"),
        *("daily_return", "cumulative_return", settings.volume_sma, "volume_ratio"),
        *SIGNALS,
    ]


def enrich(
    bars: DataFrame, settings: IndicatorSettings = DEFAULTS, series: SeriesKey = TICKER
) -> DataFrame:
    """Add moving averages, RSI, Bollinger bands, returns, volume ratio and the four signals to every bar."""
    indicator_cols = indicator_columns(settings)
    passthrough_cols = [name for name in bars.columns if name not in indicator_cols]
    return _add(
        bars,
        _moving_average_steps(settings, series),
        _rsi_steps(settings, series),
        _bollinger_band_steps(settings, series),
        _return_steps(series),
        _volume_ratio_steps(settings, series),
    ).select(*passthrough_cols, *indicator_cols)


def enrich_latest(bars: DataFrame, settings: IndicatorSettings = DEFAULTS) -> DataFrame:
    """Return each ticker's latest row exactly as ``enrich`` computes it, but without the cumulative return.

    No other indicator has a lookback longer than ``settings.memory`` bars, so older bars need not be shuffled.
    """
    recent_bars = top_n_per_key(bars, ["ticker"], [F.desc("date")], settings.memory + 1)
    return (
        enrich(recent_bars, settings)
        .filter(F.col("place") == 1)
        .drop("place", "cumulative_return")
    )


def with_moving_averages(
    bars: DataFrame, settings: IndicatorSettings = DEFAULTS
) -> DataFrame:
    """Add the short and long simple moving averages (SMA) of the close, and the golden and death cross flags.

    Both averages are equal until the short window is full, so the next bar almost always signals a crossover.
    """
    return _add(bars, _moving_average_steps(settings, TICKER))


def with_rsi(bars: DataFrame, settings: IndicatorSettings = DEFAULTS) -> DataFrame:
    """Add the relative strength index (RSI), based on simple averages, and its oversold and overbought flags.

    RSI is null for a window with no losses, so an uninterrupted rally is not flagged as overbought.
    """
    return _add(bars, _rsi_steps(settings, TICKER))


def with_bands(bars: DataFrame, settings: IndicatorSettings = DEFAULTS) -> DataFrame:
    """Add the Bollinger bands and ``bb_pct`` (%B), the close's unclamped position between the rounded bands."""
    return _add(bars, _bollinger_band_steps(settings, TICKER))


def with_returns(bars: DataFrame) -> DataFrame:
    """Add the daily return and the cumulative return compounded from rounded daily returns, both in percent."""
    return _add(bars, _return_steps(TICKER))


def with_volume_ratio(
    bars: DataFrame, settings: IndicatorSettings = DEFAULTS
) -> DataFrame:
    """Add the volume moving average, rounded to whole shares, and the ratio of each bar's volume to it."""
    return _add(bars, _volume_ratio_steps(settings, TICKER))


def daily_returns(bars: DataFrame) -> DataFrame:
    """Return ``ticker, date, daily_return`` for non-null returns, reusing the column if it already exists."""
    if "daily_return" not in bars.columns:
        bars = bars.withColumn("daily_return", daily_return(TICKER.previous("close")))
    return bars.select("ticker", "date", "daily_return").filter(
        F.isnotnull("daily_return")
    )


def moving_average_close(window_size: int, series: SeriesKey = TICKER) -> Column:
    """Compute the simple moving average of the close.

    Clean bars never have a null close, so the window skips the non-null count, saving a third of its work.
    """
    return round_half_even(
        F.sum("close").over(series.last(window_size))
        / F.least(series.bar_number(), F.lit(window_size)),
        4,
    )


def daily_return(previous_close: Column | str) -> Column:
    return round_half_even(percent_change("close", previous_close), 4)


def cumulative_return(cumulative_growth: Column) -> Column:
    """Convert the running product of growth factors to a percent return; null where the daily return is null."""
    return F.when(
        F.isnotnull("daily_return"), round_half_even((cumulative_growth - 1) * 100, 4)
    )


def crossover_flags(spread: Column, previous_spread: Column) -> dict[str, Column]:
    """Build the golden and death cross flags from the current and previous spread (short minus long average)."""
    return {
        "golden_cross": null_to_false((spread > 0) & (previous_spread <= 0)),
        "death_cross": null_to_false((spread < 0) & (previous_spread >= 0)),
    }


def is_heavy_volume() -> Column:
    return null_to_false(F.col("volume_ratio") > HEAVY_VOLUME_RATIO)


def _moving_average_steps(
    settings: IndicatorSettings, series: SeriesKey
) -> ColumnSteps:
    spread = F.col(settings.short_sma) - F.col(settings.long_sma)
    return [
        {
            settings.short_sma: moving_average_close(settings.short_window, series),
            settings.long_sma: moving_average_close(settings.long_window, series),
        },
        {"_previous_lead": series.previous(spread)},
        crossover_flags(spread, F.col("_previous_lead")),
    ]


def _rsi_steps(settings: IndicatorSettings, series: SeriesKey) -> ColumnSteps:
    change = F.col("_change")
    window = series.last(settings.rsi_window)
    rsi = F.col(settings.rsi)
    # The first bar's change is null and must stay null; ``greatest`` would treat it as zero.
    avg_gain = F.avg(F.when(change < 0, 0.0).otherwise(change)).over(window)
    avg_loss = F.avg(F.when(change > 0, 0.0).otherwise(-change)).over(window)
    return [
        {"_change": F.col("close") - series.previous("close")},
        {
            settings.rsi: round_half_even(
                100 - 100 / (1 + F.try_divide(avg_gain, avg_loss)), 2
            )
        },
        {
            "rsi_oversold": null_to_false(rsi < settings.oversold_below),
            "rsi_overbought": null_to_false(rsi > settings.overbought_above),
        },
    ]


def _bollinger_band_steps(
    settings: IndicatorSettings, series: SeriesKey
) -> ColumnSteps:
    window = series.last(settings.band_window)
    mean = F.col("_band_mean")
    half_width = F.col("_band_reach")
    lower_band = F.col("bb_lower")
    return [
        {
            "_band_mean": F.avg("close").over(window),
            "_band_reach": F.stddev_samp("close").over(window) * settings.band_width,
        },
        {
            "bb_upper": round_half_even(mean + half_width, 4),
            "bb_mid": round_half_even(mean, 4),
            "bb_lower": round_half_even(mean - half_width, 4),
        },
        {
            "bb_pct": round_half_even(
                F.try_divide(
                    F.col("close") - lower_band, F.col("bb_upper") - lower_band
                ),
                4,
            )
        },
    ]


def _return_steps(series: SeriesKey) -> ColumnSteps:
    cumulative_growth = F.product(growth_factor("daily_return")).over(series.so_far)
    return [
        {"daily_return": daily_return(series.previous("close"))},
        {"cumulative_return": cumulative_return(cumulative_growth)},
    ]


def _volume_ratio_steps(settings: IndicatorSettings, series: SeriesKey) -> ColumnSteps:
    avg_volume = F.avg("volume").over(series.last(settings.volume_window))
    return [
        {settings.volume_sma: F.rint(avg_volume).cast("bigint")},
        {
            "volume_ratio": round_half_even(
                F.try_divide("volume", settings.volume_sma), 3
            )
        },
    ]


def _add(bars: DataFrame, *indicators: ColumnSteps) -> DataFrame:
    temp_cols = []
    for steps in zip_longest(*indicators, fillvalue={}):
        columns = {name: column for step in steps for name, column in step.items()}
        temp_cols += [name for name in columns if name.startswith("_")]
        bars = bars.withColumns(columns)
    return bars.drop(*temp_cols)

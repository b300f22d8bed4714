"""Trading signals derived from the indicators, and their forward returns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.numeric import growth_factor, percent_change
from marketbars.functions.reshape import true_condition_names, explode_rows
from marketbars.functions.series import TICKER
from marketbars.operators.indicators import (
    crossover_flags,
    daily_return,
    is_heavy_volume,
    moving_average_close,
    with_moving_averages,
)
from marketbars.operators.medians import compute_exact_medians
from marketbars.operators.runs import summarize_runs
from marketbars.schemas import SIGNALS, get_existing_columns
from marketbars.settings import DEFAULTS, IndicatorSettings
from marketbars.sources.workspace import stage

HORIZONS = (1, 5, 20)


def get_latest_signals(enriched: DataFrame) -> DataFrame:
    """Return ``ticker, signals``: the sorted names of the available flags that are set on each ticker's latest bar."""
    flags = {
        name: F.max_by(name, "date") for name in get_existing_columns(enriched, SIGNALS)
    }
    return enriched.groupBy("ticker").agg(true_condition_names(flags).alias("signals"))


def find_cross_signals(
    bars: DataFrame, settings: IndicatorSettings = DEFAULTS
) -> DataFrame:
    """Return one row per golden or death cross, with the bar's row number within its ticker."""
    signal = F.when(F.col("golden_cross"), "golden_cross").when(
        F.col("death_cross"), "death_cross"
    )
    return (
        with_moving_averages(bars.withColumn("bar_no", TICKER.bar_number()), settings)
        .select(
            "ticker",
            "date",
            signal.alias("signal"),
            "bar_no",
            "close",
            settings.short_sma,
            settings.long_sma,
        )
        .filter(F.isnotnull("signal"))
    )


def crossover_trades(
    bars: DataFrame, settings: IndicatorSettings = DEFAULTS
) -> DataFrame:
    """Return trades that enter at a golden cross and exit at the next death cross. The last may still be open."""
    signal_changed = ~F.col("signal").eqNullSafe(TICKER.previous("signal"))
    signal_changes = (
        find_cross_signals(bars, settings)
        .withColumn("is_turn", signal_changed)
        .filter("is_turn")
    )
    trades = signal_changes.select(
        "ticker",
        "signal",
        F.col("date").alias("entry_date"),
        F.col("close").alias("entry_close"),
        TICKER.following("date").alias("exit_date"),
        TICKER.following("close").alias("exit_close"),
        (TICKER.following("bar_no") - F.col("bar_no")).alias("bars_held"),
    )
    entries = trades.filter(F.col("signal") == "golden_cross").drop("signal")
    return entries.withColumn(
        "trade_return", percent_change("exit_close", "entry_close")
    )


def crossover_window_sweep(
    bars: DataFrame,
    short_windows: Sequence[int] = (5, 10, 20),
    long_windows: Sequence[int] = (50, 100, 200),
) -> DataFrame:
    """Compute crossover counts, bars held and compounded growth per ticker and moving average window pair.

    Each moving average is computed once, and the pairs are only unpivoted after aggregating to one row per ticker.
    """
    window_pairs = {
        f"{short}_{long}": (short, long)
        for short, long in product(short_windows, long_windows)
    }
    averages = {
        f"mean_{length}": moving_average_close(length)
        for length in {*short_windows, *long_windows}
    }
    spreads = {
        name: F.col(f"mean_{short}") - F.col(f"mean_{long}")
        for name, (short, long) in window_pairs.items()
    }
    with_spreads = bars.withColumns(
        {**averages, "daily_return": daily_return(TICKER.previous("close"))}
    ).withColumns(
        {
            f"previous_{name}": TICKER.previous(spread)
            for name, spread in spreads.items()
        }
    )

    def aggregate_pair(name: str) -> Column:
        previous_spread = F.col(f"previous_{name}")
        flags = crossover_flags(spreads[name], previous_spread)
        in_position = previous_spread > 0
        return F.struct(
            F.lit(window_pairs[name][0]).alias("short_window"),
            F.lit(window_pairs[name][1]).alias("long_window"),
            F.count_if(flags["golden_cross"]).alias("golden_crosses"),
            F.count_if(flags["death_cross"]).alias("death_crosses"),
            F.count_if(in_position).alias("bars_held"),
            F.coalesce(
                F.product(F.when(in_position, growth_factor("daily_return"))),
                F.lit(1.0),
            ).alias("growth"),
        )

    results = with_spreads.groupBy("ticker").agg(
        F.array(*map(aggregate_pair, window_pairs)).alias("outcomes")
    )
    return results.select("ticker", F.inline_outer("outcomes"))


def find_band_breakouts(enriched: DataFrame) -> DataFrame:
    """Return the first bar of each Bollinger band breakout, and whether heavy volume confirms it."""
    side = F.when(F.col("bb_pct") > 1, "above").when(F.col("bb_pct") < 0, "below")
    return (
        enriched.withColumns({"side": side, "previous_side": TICKER.previous(side)})
        .filter(F.isnotnull("side") & ~F.col("side").eqNullSafe(F.col("previous_side")))
        .select(
            "ticker",
            "date",
            "side",
            "close",
            "bb_pct",
            "volume_ratio",
            is_heavy_volume().alias("confirmed"),
        )
    )


def find_rsi_zone_episodes(
    enriched: DataFrame, settings: IndicatorSettings = DEFAULTS
) -> DataFrame:
    """Return each run of oversold or overbought bars, with its length and most extreme RSI."""
    is_oversold = F.when(
        F.col("rsi_oversold") | F.col("rsi_overbought"), F.col("rsi_oversold")
    )
    is_oversold_run = F.bool_or("rsi_oversold")
    episodes = summarize_runs(
        enriched,
        is_oversold,
        F.when(is_oversold_run, "oversold").otherwise("overbought").alias("zone"),
        F.when(is_oversold_run, F.min(settings.rsi))
        .otherwise(F.max(settings.rsi))
        .alias("extreme_rsi"),
    )
    return episodes.select(
        "ticker", "zone", "start_date", "end_date", "bars", "extreme_rsi", "ongoing"
    )


def compute_signal_forward_returns(
    enriched: DataFrame, horizons: Sequence[int] = HORIZONS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, exact median and positive share of forward returns per signal and horizon.

    Horizons are measured in bars. The ``all_bars`` signal matches every bar and serves as a baseline.
    ``by`` lists additional grouping columns.
    """
    return_cols = {
        f"after_{n}": percent_change(TICKER.following("close", n), "close")
        for n in horizons
    }
    forward_returns = stage(
        enriched.withColumns(return_cols).select(*by, *SIGNALS, *return_cols),
        "forward-returns",
    )
    signal = F.explode(
        true_condition_names(
            {"all_bars": F.lit(True), **{name: F.col(name) for name in SIGNALS}}
        )
    )
    per_horizon = [
        {"horizon": F.lit(n), "forward_return": F.col(f"after_{n}")} for n in horizons
    ]
    events = (
        forward_returns.withColumn("signal", signal)
        .select(*by, "signal", explode_rows(*per_horizon))
        .filter(F.isnotnull("forward_return"))
    )
    keys = [*by, "signal", "horizon"]
    stats = events.groupBy(*keys).agg(
        F.count("*").alias("events"),
        F.avg("forward_return").alias("mean_return"),
        F.avg((F.col("forward_return") > 0).cast("double")).alias("share_up"),
    )
    return stats.join(
        compute_exact_medians(events, keys, "forward_return"), keys
    ).select(
        *keys,
        "events",
        "mean_return",
        F.col("median").alias("median_return"),
        "share_up",
    )

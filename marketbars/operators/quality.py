"""Data quality checks on cleaned bars: price jumps, rule violations, missing sessions and stale prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.numeric import null_to_false, is_jump, relative_change
from marketbars.functions.reshape import true_condition_names
from marketbars.functions.series import MARKET, TICKER
from marketbars.operators.adjustments import split_days
from marketbars.operators.keyed import join_by_date
from marketbars.operators.runs import summarize_runs
from marketbars.schemas import BAR_COLUMNS, PRICES
from marketbars.settings import JUMP_THRESHOLD

MIN_STALE_BARS = 5
CLOSE_TOLERANCE = 0.005


def flag_jumps(bars: DataFrame, threshold: float = JUMP_THRESHOLD) -> DataFrame:
    """Add ``prev_close``, the relative ``change`` and ``is_jump``. No bar is removed."""
    close = F.col("close")
    prev_close = F.col("prev_close")
    return bars.withColumn("prev_close", TICKER.previous("close")).withColumns(
        {
            "change": relative_change(close, prev_close),
            "is_jump": is_jump(close, prev_close, threshold),
        }
    )


def classify_jumps(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Return each price jump with its most likely ``cause``: split, rebound, bad_tick or unexplained."""
    direction = F.when(
        F.col("is_jump"), F.when(F.col("close") > F.col("prev_close"), 1).otherwise(-1)
    )
    jumps = (
        flag_jumps(bars.select("ticker", "date", "close"))
        .withColumns(
            {
                "prev_date": TICKER.previous("date"),
                "undoes_previous": null_to_false(
                    TICKER.previous(direction) == -direction
                ),
                "undone_by_next": null_to_false(
                    TICKER.following(direction) == -direction
                ),
            }
        )
        .filter("is_jump")
    )
    jumps_with_splits = with_splits_since_previous_bar(jumps, split_days(actions))
    cause = (
        F.when(F.isnotnull("split_ratio"), "split")
        .when(F.col("undoes_previous"), "rebound")
        .when(F.col("undone_by_next"), "bad_tick")
        .otherwise("unexplained")
    )
    return jumps_with_splits.select(
        "ticker", "date", "close", "prev_close", "split_ratio", cause.alias("cause")
    )


def with_splits_since_previous_bar(jumps: DataFrame, splits: DataFrame) -> DataFrame:
    """Add ``split_ratio``, the product of the ratios of all splits with ``prev_date < ex_date <= date``."""
    splits = splits.withColumnRenamed("ticker", "split_ticker")
    since_previous_bar = (F.col("ex_date") > F.col("prev_date")) & (
        F.col("ex_date") <= F.col("date")
    )
    joined = jumps.join(
        splits, (F.col("ticker") == F.col("split_ticker")) & since_previous_bar, "left"
    )
    return joined.groupBy(*jumps.columns).agg(F.product("ratio").alias("split_ratio"))


def find_bar_rule_violations(bars: DataFrame) -> DataFrame:
    """Return one row per bar and violated OHLCV validation ``rule``."""
    low, high = F.col("low"), F.col("high")
    violations = {
        "non_positive_price": F.least(*PRICES) <= 0,
        "high_below_low": high < low,
        "open_outside_range": ~F.col("open").between(low, high),
        "close_outside_range": ~F.col("close").between(low, high),
        "negative_volume": F.col("volume") < 0,
    }
    return bars.select(
        *BAR_COLUMNS, F.explode(true_condition_names(violations)).alias("rule")
    )


def missing_sessions(bars: DataFrame) -> DataFrame:
    """Return the gaps between a ticker's consecutive bars during which other tickers traded."""
    sessions = bars.select("date").distinct()
    calendar = sessions.select(
        "date",
        MARKET.bar_number().alias("session"),
        MARKET.previous("date").alias("session_before"),
        MARKET.following("date").alias("session_after"),
    )
    gaps = join_by_date(bars.select("ticker", "date"), calendar).select(
        "ticker",
        TICKER.previous("session_after").alias("gap_start"),
        F.col("session_before").alias("gap_end"),
        (F.col("session") - TICKER.previous("session") - 1).alias("sessions"),
    )
    return gaps.filter(F.col("sessions") > 0)


def stale_price_runs(bars: DataFrame, min_bars: int = MIN_STALE_BARS) -> DataFrame:
    """Return runs of at least ``min_bars`` bars with the same close, typical of halts and filled prices."""
    runs = summarize_runs(
        bars,
        F.col("close"),
        F.min("close").alias("close"),
        F.count_if(F.col("volume") == 0).alias("zero_volume_bars"),
    )
    return runs.filter(F.col("bars") >= min_bars)


def reconcile(feed_bars: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Return mismatches between the deduplicated feed and the store, within each ticker's overlapping date range."""

    def prefix_columns(bars: DataFrame, prefix: str) -> DataFrame:
        prefixed = [
            F.col(column).alias(f"{prefix}_{column}")
            for column in ("date", "close", "volume")
        ]
        return bars.select("ticker", "date", *prefixed)

    joined = prefix_columns(feed_bars, "feed").join(
        prefix_columns(stored_bars, "store"), ["ticker", "date"], "full"
    )
    in_date_range = [
        F.col("date").between(
            F.min(date_col).over(TICKER.whole), F.max(date_col).over(TICKER.whole)
        )
        for date_col in ("feed_date", "store_date")
    ]
    finding = (
        F.when(F.isnull("store_date"), "only_in_feed")
        .when(F.isnull("feed_date"), "only_in_store")
        .when(F.isnull("feed_close"), "close_missing")
        .when(
            F.abs(F.col("feed_close") - F.col("store_close")) > CLOSE_TOLERANCE,
            "close_differs",
        )
        .when(F.col("feed_volume") != F.col("store_volume"), "volume_differs")
    )
    return (
        joined.withColumn(
            "finding", F.when(in_date_range[0] & in_date_range[1], finding)
        )
        .filter(F.isnotnull("finding"))
        .select(
            "ticker",
            "date",
            "finding",
            "feed_close",
            "store_close",
            "feed_volume",
            "store_volume",
        )
    )

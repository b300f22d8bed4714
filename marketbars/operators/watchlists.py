"""Per-watchlist views: active signals, return matrix and equal-weight index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.numeric import growth_factor
from marketbars.functions.series import WATCHLIST
from marketbars.functions.text import label
from marketbars.operators.indicators import daily_returns
from marketbars.operators.keyed import join_watchlists, salted_join
from marketbars.operators.signals import get_latest_signals
from marketbars.sources.workspace import stage


def active_signals(enriched: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return, per watchlist and signal, the tickers that have the signal set on their own latest bar."""
    ticker_signals = get_latest_signals(enriched).select(
        "ticker", F.explode("signals").alias("signal")
    )
    return (
        join_watchlists(watchlists, ticker_signals)
        .groupBy("list_id", "signal")
        .agg(
            F.sort_array(F.collect_list("ticker")).alias("tickers"),
            F.count("*").alias("ticker_count"),
        )
    )


def compute_watchlist_index(bars: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Compute an equal-weight index (base 100) per watchlist, averaging over the members with a return each day."""
    daily_stats = (
        join_watchlists(watchlists, daily_returns(bars))
        .groupBy("list_id", "date")
        .agg(F.count("*").alias("members"), F.avg("daily_return").alias("mean_return"))
    )
    return daily_stats.withColumn(
        "index_level",
        100 * F.product(growth_factor("mean_return")).over(WATCHLIST.so_far),
    )


def build_return_matrices(bars: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return one row per watchlist and date, with ``labels`` and ``daily_returns`` as parallel arrays.

    No aggregation group holds more data than a single output row.
    """
    returns = stage(daily_returns(bars), "returns")
    members = join_watchlists(watchlists, returns.select("ticker").distinct())
    headers = stage(
        members.groupBy("list_id").agg(
            F.sort_array(F.collect_list("ticker")).alias("tickers")
        ),
        "headers",
    )
    ticker_positions = headers.select(
        "list_id", F.posexplode("tickers").alias("position", "ticker")
    )
    sparse_rows = (
        salted_join(ticker_positions, returns, "ticker", ["list_id"])
        .groupBy("list_id", "date")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "daily_return"))).alias(
                "cells"
            )
        )
    )
    labelled = sparse_rows.join(
        headers.select("list_id", F.transform("tickers", label).alias("labels")),
        "list_id",
    )
    return labelled.select(
        "list_id",
        "date",
        "labels",
        _to_dense_array(F.col("cells"), F.size("labels")).alias("daily_returns"),
    )


def _to_dense_array(cells: Column, width: Column) -> Column:
    """Convert sparse cells, sorted by position, to a null-padded dense array in O(``width``) time."""

    def null_array(count: Column) -> Column:
        return F.array_repeat(F.lit(None).cast("double"), count)

    def left_pad_cell(cell: Column, index: Column) -> Column:
        next_position = F.coalesce(F.get(cells, index - 1)["position"] + 1, F.lit(0))
        return F.concat(
            null_array(cell["position"] - next_position), F.array(cell["daily_return"])
        )

    padded = F.concat(
        F.flatten(F.transform(cells, left_pad_cell)),
        null_array(width - 1 - F.element_at(cells, -1)["position"]),
    )
    return F.when(F.size(cells) == width, cells["daily_return"]).otherwise(padded)

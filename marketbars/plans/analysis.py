"""Analysis job: build the report and chart tables from an existing bar store.

No settings are needed. Each table uses the indicator columns present in the store; indicators are not recomputed.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.text import label
from marketbars.operators.correlation import watchlist_correlation
from marketbars.operators.keyed import join_watchlists
from marketbars.operators.signals import get_latest_signals
from marketbars.operators.summaries import (
    indicator_panels,
    latest_snapshot,
    get_panel_columns,
    rebase_prices,
    filter_trailing_days,
)
from marketbars.operators.watchlists import active_signals
from marketbars.schemas import BAR_KEY, SIGNALS, has_column, rsi_column
from marketbars.sources.inputs import repartition_by_ticker
from marketbars.sources.outputs import Outputs
from marketbars.sources.store import BarStore
from marketbars.sources.workspace import cached, run_concurrently

log = logging.getLogger(__name__)


def analyse_tickers(store: BarStore, outputs: Outputs) -> DataFrame:
    """Write ``latest_snapshot``, ``latest_signals`` and, if the store has an RSI column, ``indicator_panels``.

    Returns one row per ticker with a fixed schema. Values missing from the store are null or empty.
    """
    stored_bars = store.load()
    with cached(_prepare_analysis_bars(stored_bars)) as enriched:
        snapshot = _write_tables(enriched, outputs)
    if rsi_col := rsi_column(stored_bars):
        panel_counts = (
            outputs.table("indicator_panels")
            .read()
            .groupBy("ticker")
            .agg(F.count("*").alias("panel_bars"))
        )
        snapshot = snapshot.withColumnRenamed(rsi_col, "rsi").join(
            panel_counts, "ticker"
        )
    else:
        snapshot = snapshot.withColumn("panel_bars", F.lit(0).cast("bigint"))
    metric_cols = ("close", "daily_return", "cumulative_return", "rsi", "volume_ratio")
    missing_cols = {
        name: F.lit(None).cast("double")
        for name in metric_cols
        if name not in snapshot.columns
    }
    return snapshot.withColumns(missing_cols).select(
        "ticker",
        F.lit(rsi_col).cast("string").alias("rsi_column"),
        *metric_cols,
        "signals",
        F.lit(sorted(get_panel_columns(stored_bars)) if rsi_col else [])
        .cast("array<string>")
        .alias("panel_columns"),
        "panel_bars",
    )


def run_analysis(store: BarStore, watchlists: DataFrame, outputs: Outputs) -> DataFrame:
    """Write the ``analyse_tickers`` tables, ``rebased_prices``, and the per-watchlist ``active_signals`` and
    ``correlations``. Also write and return ``overview``, with one row per watchlist and stored ticker.
    """
    with cached(_prepare_analysis_bars(store.load())) as enriched, cached(
        watchlists.select("list_id", "ticker")
    ) as entries:
        entries.count()
        builders = {
            "active_signals": partial(active_signals, watchlists=entries),
            "rebased_prices": rebase_prices,
        }
        if has_column(enriched, "daily_return"):
            builders["correlations"] = partial(
                watchlist_correlation, watchlists=entries
            )
        else:
            log.warning(
                "The store has no daily returns, so the correlations are skipped"
            )
        snapshot = _write_tables(enriched, outputs, **builders).drop(
            "last_date", "days_behind", "rsi_date"
        )
        snapshot = snapshot.join(_compute_chart_metrics(enriched), "ticker")
        overview = join_watchlists(entries, snapshot).select(
            "list_id", "ticker", label("ticker").alias("label"), *snapshot.columns[1:]
        )
        if "correlations" in builders:
            overview = _with_strong_peers(
                overview, outputs.table("correlations").read()
            )
        outputs.table("overview").replace(overview)
    return outputs.table("overview").read()


def _prepare_analysis_bars(stored_bars: DataFrame) -> DataFrame:
    """Prune the stored bars to the columns the output tables need and repartition by ticker."""
    used_cols = {
        *BAR_KEY,
        *get_panel_columns(stored_bars),
        "daily_return",
        "cumulative_return",
        "volume_ratio",
        *SIGNALS,
    }
    return repartition_by_ticker(
        stored_bars.select(
            *[name for name in stored_bars.columns if name.lower() in used_cols]
        )
    )


def _write_tables(
    enriched: DataFrame, outputs: Outputs, **builders: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Write the per-ticker and ``builders`` tables from the cached bars; return the snapshot with ``signals``."""
    builders["latest_snapshot"] = latest_snapshot
    if rsi_column(enriched):
        builders["indicator_panels"] = indicator_panels
    else:
        log.warning("The store has no RSI column, so the indicator panels are skipped")

    def write_table(name: str) -> None:
        outputs.table(name).replace(builders[name](enriched))

    # Write this table first to materialize both caches. Spark reuses it in the tables derived from it.
    with cached(get_latest_signals(enriched)) as signals:
        outputs.table("latest_signals").replace(signals)
        run_concurrently(
            outputs.spark, *[partial(write_table, name) for name in builders]
        )
    return (
        outputs.table("latest_snapshot")
        .read()
        .join(outputs.table("latest_signals").read(), "ticker")
    )


def _compute_chart_metrics(enriched: DataFrame) -> DataFrame:
    """Compute each ticker's last ``rebased`` price and its ``panel_bars`` count.

    One pass is enough because a panel always includes the ticker's last bar.
    """
    bars = rebase_prices(enriched).drop("label")
    panel_bars = F.lit(0).cast("bigint")
    if rsi_column(enriched):
        bars = filter_trailing_days(bars)
        panel_bars = F.count("*")
    return bars.groupBy("ticker").agg(
        F.max_by("rebased", "date").alias("rebased"), panel_bars.alias("panel_bars")
    )


def _with_strong_peers(overview: DataFrame, correlations: DataFrame) -> DataFrame:
    strong_pairs = correlations.filter(
        F.col("strong") & (F.col("ticker_a") != F.col("ticker_b"))
    )
    peer_counts = strong_pairs.groupBy(
        "list_id", F.col("ticker_a").alias("ticker")
    ).agg(F.count("*").alias("strong_peers"))
    return overview.join(peer_counts, ["list_id", "ticker"], "left").fillna(
        0, ["strong_peers"]
    )

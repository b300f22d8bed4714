"""Incrementally append new trading days to an enriched store without reading or rewriting its history.

Indicators resume from the ``store_tail`` state table. It holds enough of each ticker's latest bars to cover
the longest lookback window, with the unrounded ``growth`` used for the cumulative return. In the union of
tail and new bars, a null ``growth`` identifies the new ones.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.numeric import growth_factor, null_to_false
from marketbars.functions.series import TICKER
from marketbars.operators.indicators import cumulative_return, enrich
from marketbars.schemas import BAR_COLUMNS
from marketbars.settings import DEFAULTS, IndicatorSettings
from marketbars.sources.outputs import Outputs
from marketbars.sources.workspace import cached, stage

log = logging.getLogger(__name__)

_TAIL_COLUMNS = ("ticker", "date", "close", "volume")


def extend_store(
    new_bars: DataFrame, outputs: Outputs, settings: IndicatorSettings = DEFAULTS
) -> int:
    """Enrich new bars and append them to the store, creating it if needed. Return the number of bars appended.

    Bars on or before their ticker's last stored date are skipped, so the load is idempotent.
    Skipped bars that are missing from the store, or differ from it, are quarantined in ``late_bars``.
    """
    bars = new_bars.select(*BAR_COLUMNS)
    tail = _load_tail(outputs, settings)
    if tail is not None:
        _quarantine_late_bars(bars, tail, outputs)
    with cached(
        enrich(bars, settings)
        if tail is None
        else _enrich_incrementally(tail, bars, settings)
    ) as increment:
        count = increment.count()
        outputs.store.append(increment)
        outputs.table("store_tail").replace(
            _build_new_tail(tail, increment, settings), **_tail_tags(outputs, settings)
        )
    return count


def _quarantine_late_bars(bars: DataFrame, tail: DataFrame, outputs: Outputs) -> None:
    """Append late-arriving bars that are not already stored or quarantined to ``late_bars``.

    The store is read only if the load overlaps its history, and only from the earliest overlapping date.
    """
    watermarks = tail.groupBy("ticker").agg(F.max("date").alias("last_stored"))
    overlapping = (
        bars.join(watermarks, "ticker")
        .filter(F.col("date") <= F.col("last_stored"))
        .select(*BAR_COLUMNS)
    )
    min_date = overlapping.agg(F.min("date")).first()[0]
    quarantine = outputs.table("late_bars")
    if min_date is None:
        return
    existing = (
        outputs.store.load(selective=True)
        .filter(F.col("date") >= min_date)
        .select(*BAR_COLUMNS)
    )
    with cached(
        overlapping.subtract(
            existing.union(quarantine.read()) if quarantine.exists() else existing
        )
    ) as late_bars:
        if count := late_bars.count():
            quarantine.append(late_bars)
            log.warning(
                "%d bars came too late to be appended; see %s", count, quarantine.path
            )


def _enrich_incrementally(
    tail: DataFrame, bars: DataFrame, settings: IndicatorSettings
) -> DataFrame:
    """Enrich the new bars using the tail as lookback history, and return only the new bars."""
    is_stored = F.isnotnull("growth")
    last_stored_date = F.max(F.when(is_stored, F.col("date"))).over(TICKER.whole)
    combined = (
        bars.unionByName(tail, allowMissingColumns=True)
        .withColumn("is_new", ~null_to_false(F.col("date") <= last_stored_date))
        .filter(is_stored | F.col("is_new"))
    )
    return (
        enrich(combined, settings)
        .withColumn("factor", _growth_factor())
        .withColumn(
            "cumulative_return",
            cumulative_return(F.product("factor").over(TICKER.so_far)),
        )
        .filter("is_new")
        .drop("growth", "is_new", "factor")
    )


def _growth_factor() -> Column:
    """Return the daily growth factor for a new bar, or the cumulative growth to date for the last tail bar."""
    is_last_tail_bar = TICKER.following("growth").isNull()
    return F.when(F.isnull("growth"), growth_factor("daily_return")).when(
        is_last_tail_bar, F.col("growth")
    )


def _build_new_tail(
    tail: DataFrame | None, increment: DataFrame, settings: IndicatorSettings
) -> DataFrame:
    combined = increment.select(
        *_TAIL_COLUMNS, "daily_return", F.lit(None).cast("double").alias("growth")
    )
    if tail is not None:
        combined = combined.unionByName(tail, allowMissingColumns=True)
    return (
        combined.withColumns(
            {
                "factor": _growth_factor(),
                "near_end": TICKER.following("date", settings.memory).isNull(),
            }
        )
        .withColumn(
            "growth",
            F.coalesce("growth", F.product("factor").over(TICKER.so_far), F.lit(1.0)),
        )
        .filter("near_end")
        .select(*_TAIL_COLUMNS, "growth")
    )


def _load_tail(outputs: Outputs, settings: IndicatorSettings) -> DataFrame | None:
    """Load the store's tail, rebuilding it if the saved one does not match the store version or lookback."""
    if outputs.store.version() is None:
        return None
    tail_table = outputs.table("store_tail")
    if all(
        tail_table.tag(name) == value
        for name, value in _tail_tags(outputs, settings).items()
    ):
        return tail_table.read()
    return stage(_build_new_tail(None, outputs.store.load(), settings), "store-tail")


def _tail_tags(outputs: Outputs, settings: IndicatorSettings) -> dict[str, object]:
    return {
        "store_version": outputs.store.version(),
        "bars_per_ticker": settings.memory,
    }

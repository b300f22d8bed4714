"""Maintain each ticker's current indicators from a stream of clean bars that may arrive out of order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketbars.operators.indicators import enrich_latest
from marketbars.settings import DEFAULTS, IndicatorSettings
from marketbars.sources.outputs import Outputs
from marketbars.streaming.batches import BatchId, UpsertTable, start_foreach_batch


def start_indicators(
    bars: DataFrame,
    outputs: Outputs,
    settings: IndicatorSettings = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """After each micro-batch, upsert the indicators for the latest bar of every ticker that received a new bar.

    The state store keeps only the bars within the lookback windows, and the batch operator runs on
    those, so the values are bit-identical to the batch job's. The cumulative return is omitted.
    """

    def process_batch(updates_df: DataFrame, batch_id: BatchId) -> None:
        exploded_df = updates_df.select(
            "ticker", "bars", F.inline(F.arrays_zip("day", "close", "volume"))
        )
        recent_bars = exploded_df.select(
            "ticker",
            F.date_from_unix_date("day").alias("date"),
            "bars",
            "close",
            "volume",
        )
        _current_indicators_table(outputs).upsert(
            enrich_latest(recent_bars, settings), batch_id
        )

    return start_foreach_batch(
        _track_recent_bars(bars, settings.memory + 1),
        process_batch,
        outputs,
        every,
        "update",
    )


def current_indicators(outputs: Outputs) -> DataFrame:
    """Return one row per ticker with its bar count (``bars``) and the date and indicators of its latest bar."""
    return _current_indicators_table(outputs).read()


def _current_indicators_table(outputs: Outputs) -> UpsertTable:
    return UpsertTable(outputs.table("current_indicators"), ["ticker"])


def _track_recent_bars(bars: DataFrame, max_bars: int) -> DataFrame:
    """Emit each updated ticker's bar count and its last ``max_bars`` bars as arrays.

    The state also tracks the days seen, so a redelivered bar is not counted twice. As in the other
    streams, the bar from the later batch takes precedence; within a batch, the one with the highest values does.
    """
    bar_dtype = np.dtype([("day", "<i4"), ("close", "<f8"), ("volume", "<i8")])

    def dedupe_and_trim(rows: np.ndarray) -> np.ndarray:
        """Return the first row for each of the last ``max_bars`` days, in date order."""
        return rows[np.unique(rows["day"], return_index=True)[1][-max_bars:]]

    def update_state(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        seen_bytes, recent_bytes = state.getOption or (b"", b"")
        seen_days, recent_bars = np.frombuffer(
            seen_bytes, bar_dtype["day"]
        ), np.frombuffer(recent_bytes, bar_dtype)
        new_bars = np.empty(0, bar_dtype)
        for chunk in chunks:
            rows = np.rec.fromarrays(
                [chunk[name].to_numpy() for name in bar_dtype.names], dtype=bar_dtype
            )
            new_bars = dedupe_and_trim(np.sort(np.concatenate([new_bars, rows]))[::-1])
            seen_days = np.union1d(seen_days, rows["day"])
        recent_bars = dedupe_and_trim(np.concatenate([new_bars, recent_bars]))
        if (seen_days.tobytes(), recent_bars.tobytes()) != (seen_bytes, recent_bytes):
            state.update((seen_days.tobytes(), recent_bars.tobytes()))
            arrays = {name: [recent_bars[name].copy()] for name in bar_dtype.names}
            yield pd.DataFrame({"ticker": key, "bars": len(seen_days), **arrays})

    epoch_day_bars = bars.select(
        "ticker", F.unix_date("date").alias("day"), "close", "volume"
    )
    return epoch_day_bars.groupBy("ticker").applyInPandasWithState(
        update_state,
        outputStructType="ticker string, bars bigint, day array<int>, close array<double>, volume array<bigint>",
        stateStructType="seen binary, recent binary",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )

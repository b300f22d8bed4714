"""Raise crossover alerts for watchlist tickers, and withdraw them if late-arriving bars invalidate them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.operators.keyed import join_watchlists, filter_by_tickers
from marketbars.operators.signals import find_cross_signals
from marketbars.schemas import BAR_KEY
from marketbars.settings import DEFAULTS, IndicatorSettings
from marketbars.sources.outputs import Outputs
from marketbars.sources.workspace import cached
from marketbars.streaming.batches import (
    BatchId,
    UpsertTable,
    append_idempotent,
    is_batch_committed,
    start_foreach_batch,
)

_ALERT_COLUMNS = ("list_id", "ticker", "date", "signal", "close")


def start_cross_alerts(
    bars: DataFrame,
    watchlists: DataFrame,
    outputs: Outputs,
    settings: IndicatorSettings = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that appends ``raise`` and ``withdraw`` actions to the ``outbox`` table after each micro-batch.

    A late bar shifts the rolling windows that follow it, whatever its date. The close history is therefore
    stored, and the crossovers of each updated ticker are recomputed and compared with the active alerts.
    """
    closes = UpsertTable(outputs.table("closes"), BAR_KEY)
    outbox = outputs.table("outbox")
    last_sent = _last_sent_table(outputs)

    def compute_alert_changes(updated_tickers: DataFrame) -> DataFrame:
        """Return the alerts to raise (expected but not active) and to withdraw (active but no longer expected)."""
        crosses = find_cross_signals(closes.read_tickers(updated_tickers), settings)
        alerts = join_watchlists(watchlists, crosses).select(
            *_ALERT_COLUMNS, F.lit(1).alias("due")
        )
        if last_sent.exists():
            active_alerts = _standing(last_sent.read_near(updated_tickers)).transform(
                filter_by_tickers(updated_tickers)
            )
            combined = alerts.unionByName(active_alerts.withColumn("due", F.lit(-1)))
            alerts = (
                combined.groupBy(*_ALERT_COLUMNS)
                .agg(F.sum("due").alias("due"))
                .filter(F.col("due") != 0)
            )
        return alerts.select(
            *_ALERT_COLUMNS,
            F.when(F.col("due") > 0, "raise").otherwise("withdraw").alias("action"),
        )

    def process_batch(batch: DataFrame, batch_id: BatchId) -> None:
        if not is_batch_committed(outbox, batch_id):
            closes.upsert(batch.select(*BAR_KEY, "close"), batch_id)
            with cached(batch.select("ticker").distinct()) as updated_tickers:
                changes = compute_alert_changes(updated_tickers).withColumn(
                    "batch_id", F.lit(outbox.writes()).cast("bigint")
                )
                append_idempotent(outbox, changes, batch_id)
        last_sent.upsert(
            outbox.read()
            .filter(F.col("batch_id") == outbox.writes() - 1)
            .drop("batch_id"),
            batch_id,
        )

    return start_foreach_batch(bars, process_batch, outputs, every)


def read_active_alerts(outputs: Outputs) -> DataFrame:
    """Return the alerts that have been raised and not subsequently withdrawn."""
    return _standing(_last_sent_table(outputs).read())


def _standing(last_sent: DataFrame) -> DataFrame:
    return last_sent.filter(F.col("action") == "raise").select(*_ALERT_COLUMNS)


def _last_sent_table(outputs: Outputs) -> UpsertTable:
    """Return the table of the latest action per alert, which avoids scanning the ever-growing outbox."""
    return UpsertTable(
        outputs.table("last_sent"), ["ticker", "list_id", "date", "signal", "close"]
    )

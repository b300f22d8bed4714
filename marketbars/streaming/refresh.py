"""Incrementally refresh the enriched store and its summary from the quote feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.operators.cleaning import (
    arrival_precedence,
    coerce_types,
    clean_deduped_bars,
    dedupe_bars,
    get_rejected_quotes,
    filter_usable_quotes,
)
from marketbars.operators.collection import adjust_prices, within
from marketbars.operators.indicators import enrich
from marketbars.operators.summaries import build_ticker_summary
from marketbars.plans.running import publish_enriched, publish_summary
from marketbars.schemas import BAR_KEY
from marketbars.settings import DEFAULTS, IndicatorSettings, Period
from marketbars.sources.outputs import Outputs
from marketbars.sources.workspace import cached, kept_on_disk, run_concurrently
from marketbars.streaming.batches import (
    BatchId,
    UpsertTable,
    append_idempotent,
    start_foreach_batch,
)


def start_refresh(
    feed: DataFrame,
    watchlists: DataFrame,
    period: Period,
    outputs: Outputs,
    settings: IndicatorSettings = DEFAULTS,
    every: str | None = None,
) -> StreamingQuery:
    """Refresh the store after each micro-batch so it matches a daily run over all input read so far.

    A correction changes all prices filled from it and all later indicators, so each affected ticker is
    recomputed from the ``delivered`` table, which holds the deduplicated quotes before filling. Other tickers
    are recomputed only if the job restarts with a different period, settings or set of tickers.
    """
    delivered_table = UpsertTable(
        outputs.table("delivered"), BAR_KEY, arrival_precedence
    )
    summary_table = outputs.table("tickers")
    watched_table = outputs.table("watched")

    def recompute_enriched(tickers: DataFrame) -> DataFrame:
        return enrich(
            clean_deduped_bars(within(delivered_table.read_tickers(tickers), period)),
            settings,
        )

    def refresh_tickers(affected_tickers: DataFrame) -> None:
        outputs.store.save(recompute_enriched(affected_tickers), affected_tickers)
        new_summary = build_ticker_summary(outputs.store.last_written(), settings).join(
            affected_tickers, "ticker", "left_semi"
        )
        existing_summary = (
            summary_table.read() if summary_table.exists() else new_summary.limit(0)
        )
        publish_summary(
            new_summary.unionByName(
                existing_summary.join(affected_tickers, "ticker", "left_anti")
            ),
            outputs,
        )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        # Persist the batch; otherwise Spark would re-read all columns of its files for each action.
        with (
            kept_on_disk(coerce_types(batch_df).drop("date_text")) as typed_df,
            cached(
                typed_df.select("ticker")
                .distinct()
                .join(watched_table.read(), "ticker", "left_semi")
            ) as affected_tickers,
        ):
            quotes = adjust_prices(filter_usable_quotes(typed_df).drop("delivery_id"))
            delivered_table.upsert(dedupe_bars(quotes).drop("copies"), batch_id)
            run_concurrently(
                outputs.spark,
                lambda: append_idempotent(
                    outputs.table("quarantine"), get_rejected_quotes(typed_df), batch_id
                ),
                lambda: refresh_tickers(affected_tickers),
            )

    requested_tickers = watchlists.select("ticker").distinct()
    config_fingerprint = f"{period} {settings} {requested_tickers.agg(F.bit_xor(F.xxhash64('ticker'))).first()[0]}"
    if watched_table.tag("setup") != config_fingerprint:
        if delivered_table.exists():
            publish_enriched(recompute_enriched(requested_tickers), outputs, settings)
        watched_table.replace(requested_tickers, setup=config_fingerprint)
    return start_foreach_batch(feed, process_batch, outputs, every)

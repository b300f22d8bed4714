"""Queries that backfill the streaming jobs from the archived tables in multiple micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.queries.defaults import RUN_PERIOD, STORE_BUCKETS
from marketbars.settings import DEFAULTS, Period
from marketbars.sources.inputs import DataFolder
from marketbars.sources.outputs import Outputs
from marketbars.streaming import alerts, indicators, monitoring, quotes, refresh
from marketbars.streaming.backfill import backfill


def refresh_store(
    spark: SparkSession, data_dir: str, period: Period = RUN_PERIOD
) -> DataFrame:
    """Stream all deliveries and return the enriched store."""
    inputs = DataFolder(spark, data_dir)
    outputs = Outputs.fresh(spark, "refresh", STORE_BUCKETS)
    backfill(
        refresh.start_refresh,
        inputs.quote_feed(),
        outputs=outputs,
        watchlists=inputs.watchlists(),
        period=period,
    )
    return outputs.store.load()


def stream_quote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all CSV files as a stream and return the current bars."""
    outputs = Outputs.fresh(spark, "file-ingest")
    backfill(
        quotes.start_file_ingest,
        DataFolder(spark, data_dir).quote_files(),
        outputs=outputs,
    )
    return quotes.read_current_file_bars(outputs)


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full feed and return the latest quote for each ticker."""
    outputs = Outputs.fresh(spark, "quote-board")
    backfill(
        quotes.start_quote_board,
        DataFolder(spark, data_dir).quote_feed(),
        outputs=outputs,
    )
    return quotes.quote_board(outputs)


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all bars and return the current indicators for each ticker."""
    outputs = Outputs.fresh(spark, "live-indicators")
    backfill(
        indicators.start_indicators,
        DataFolder(spark, data_dir).daily_bars(),
        outputs=outputs,
    )
    return indicators.current_indicators(outputs).drop(
        "volume", "bb_mid", DEFAULTS.volume_sma
    )


def stream_cross_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all bars and return the active crossover alerts."""
    inputs = DataFolder(spark, data_dir)
    outputs = Outputs.fresh(spark, "cross-alerts")
    backfill(
        alerts.start_cross_alerts,
        inputs.daily_bars(),
        outputs=outputs,
        watchlists=inputs.watchlists(),
    )
    return alerts.read_active_alerts(outputs)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed health metrics in ten-minute tumbling windows."""
    outputs = Outputs.fresh(spark, "feed-health")
    backfill(
        monitoring.start_feed_health,
        DataFolder(spark, data_dir).quote_feed(),
        outputs=outputs,
    )
    return monitoring.feed_health(outputs)


def stream_overdue_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested tickers whose quotes arrived late or never arrived."""
    inputs = DataFolder(spark, data_dir)
    outputs = Outputs.fresh(spark, "overdue-requests")
    backfill(
        monitoring.start_overdue_requests,
        inputs.deliveries(),
        inputs.quote_feed(),
        outputs=outputs,
    )
    return monitoring.overdue_requests(outputs)

"""Data quality checks on the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import quality
from marketbars.operators.cleaning import dedupe_bars, parse_usable_quotes
from marketbars.sources.inputs import DataFolder


def flag_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's change from the previous close and flag moves of more than 50%."""
    return quality.flag_jumps(
        DataFolder(spark, data_dir).daily_bars().select("ticker", "date", "close")
    )


def explain_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each price jump as a split, a bad tick, a rebound or unexplained."""
    inputs = DataFolder(spark, data_dir)
    return quality.classify_jumps(inputs.daily_bars(), inputs.corporate_actions())


def bar_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars with invalid prices or volume, with one row per violated rule."""
    return quality.find_bar_rule_violations(DataFolder(spark, data_dir).daily_bars())


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each ticker's history, measured in trading days."""
    return quality.missing_sessions(DataFolder(spark, data_dir).daily_bars())


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive bars with an unchanged close price."""
    return quality.stale_price_runs(DataFolder(spark, data_dir).daily_bars())


def reconcile_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the provider's latest quotes and the stored history."""
    inputs = DataFolder(spark, data_dir)
    quotes = parse_usable_quotes(inputs.quote_feed()).select(
        "ticker", "date", "close", "volume", "received_at", "seq"
    )
    return quality.reconcile(dedupe_bars(quotes), inputs.daily_bars())

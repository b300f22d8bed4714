"""Queries for the full cleaning stage and its individual steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import cleaning
from marketbars.plans.stages import run_cleaning, run_typing
from marketbars.schemas import BAR_COLUMNS
from marketbars.sources.inputs import DataFolder
from marketbars.sources.outputs import Outputs
from marketbars.sources.workspace import stage


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full feed as typed bars, one per ticker and date, with no missing prices."""
    return run_cleaning(
        DataFolder(spark, data_dir).quote_feed(), Outputs.fresh(spark, "cleaning")
    )


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feed row cast to the bar schema, with its validation status."""
    typed = run_typing(
        DataFolder(spark, data_dir).quote_feed(), Outputs.fresh(spark, "typing")
    )
    return typed.select("seq", *BAR_COLUMNS, "status")


def dedupe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed by ticker and date, returning each retained row with its ``copies`` count."""
    deduped = cleaning.get_unadjusted_bars(DataFolder(spark, data_dir).quote_feed())
    return deduped.select(*BAR_COLUMNS, "seq", "delivery_id", "copies")


def fill_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each missing price with its fill value and the source of that value."""
    return cleaning.get_filled_prices(
        cleaning.get_unadjusted_bars(DataFolder(spark, data_dir).quote_feed())
    )


def unpriced_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers that cleaning drops because one of their price columns is always null."""
    return cleaning.find_unpriced_tickers(
        cleaning.get_unadjusted_bars(DataFolder(spark, data_dir).quote_feed())
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row report that accounts for every feed row by cleaning outcome."""
    typed = cleaning.coerce_types(DataFolder(spark, data_dir).quote_feed())
    return cleaning.build_cleaning_report(
        stage(cleaning.preaggregate_quotes(typed), "sifted-quotes")
    )

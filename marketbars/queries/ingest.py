"""Queries that ingest quotes from the feed, CSV files and wide-format downloads, and report missing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.parsing import truncate_volume
from marketbars.operators import audit, collection
from marketbars.operators.cleaning import coerce_types, parse_usable_quotes
from marketbars.plans.stages import (
    run_collection,
    run_file_reading,
    run_file_validation,
)
from marketbars.queries.defaults import RUN_PERIOD
from marketbars.schemas import BAR_COLUMNS
from marketbars.settings import Period
from marketbars.sources import quote_files
from marketbars.sources.inputs import DataFolder
from marketbars.sources.outputs import Outputs


def collect_quotes(
    spark: SparkSession, data_dir: str, period: Period = RUN_PERIOD
) -> DataFrame:
    """Return the period's typed quotes for watchlist tickers, adjusted for splits and dividends."""
    inputs = DataFolder(spark, data_dir)
    return run_collection(
        inputs.quote_feed(),
        inputs.watchlists(),
        period,
        Outputs.fresh(spark, "collection"),
    )


def missing_tickers(
    spark: SparkSession, data_dir: str, period: Period = RUN_PERIOD
) -> DataFrame:
    """List the tickers that a run skips in each watchlist, with the reason."""
    inputs = DataFolder(spark, data_dir)
    return collection.missing_tickers(
        coerce_types(inputs.quote_feed()), inputs.watchlists(), period
    )


def validate_quote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each delivered CSV file, including the reason for any rejection."""
    results = run_file_validation(
        DataFolder(spark, data_dir).quote_files(),
        Outputs.fresh(spark, "file-validation"),
    )
    return results.select(
        "file_id", "status", "missing_columns", "data_lines", "bad_dates"
    )


def read_quote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all accepted CSV files into a single typed DataFrame."""
    quotes = run_file_reading(
        DataFolder(spark, data_dir).quote_files(), Outputs.fresh(spark, "file-reading")
    )
    return quotes.select("file_id", "line_no", *BAR_COLUMNS)


def unpivot_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the downloads from wide to long format, dropping empty bars."""
    bars = collection.unpivot_quotes(DataFolder(spark, data_dir).wide_quotes())
    return bars.select("seq", "download_id", *BAR_COLUMNS)


def missing_from_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tickers missing from each wide-format download, labelled as absent or empty."""
    return collection.missing_from_downloads(DataFolder(spark, data_dir).wide_quotes())


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the adjusted bars from all three sources, keeping duplicates and tagging each row with its source."""
    inputs = DataFolder(spark, data_dir)
    sources = {
        "feed": collection.adjust_prices(parse_usable_quotes(inputs.quote_feed())),
        "file": quote_files.read_quote_files(inputs.quote_files()),
        "download": collection.unpivot_quotes(inputs.wide_quotes()).withColumn(
            "volume", truncate_volume(F.col("volume"))
        ),
    }
    combined = collection.union_feeds(
        *[bars.withColumn("source", F.lit(name)) for name, bars in sources.items()]
    )
    return combined.select(
        "source", "delivery_id", "file_id", "download_id", *BAR_COLUMNS
    )


def ticker_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, date and delivery counts and data freshness for each ticker in the feed."""
    return audit.compute_ticker_counts(
        parse_usable_quotes(DataFolder(spark, data_dir).quote_feed())
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile provider requests with the received quotes, reporting failures, skipped tickers and latency."""
    inputs = DataFolder(spark, data_dir)
    return audit.audit_deliveries(
        inputs.deliveries(), coerce_types(inputs.quote_feed())
    )


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct tickers and bars received each day, and the cumulative distinct bar count."""
    return audit.approx_feed_coverage(
        parse_usable_quotes(DataFolder(spark, data_dir).quote_feed())
    )

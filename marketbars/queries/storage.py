"""Queries that save, load and maintain stored bars."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators import history, summaries
from marketbars.operators.adjustments import back_adjust
from marketbars.operators.cleaning import clean_bars, parse_usable_quotes
from marketbars.operators.indicators import enrich
from marketbars.plans import extension, maintenance
from marketbars.queries.defaults import (
    AUDIT_TIMESTAMP,
    BENCHMARK,
    CHARTED_TICKER,
    HISTORY_UPDATED_AT,
    LOAD_BOUNDARIES,
    STORE_BUCKETS,
)
from marketbars.sources.inputs import DataFolder
from marketbars.sources.outputs import Outputs
from marketbars.sources.summary_csv import SummaryCsv


def store_round_trip(
    spark: SparkSession, data_dir: str, rerun_ticker: str = BENCHMARK
) -> DataFrame:
    """Save all bars, save one ticker again, write a summary CSV to the store's folder, and reload the store."""
    bars = DataFolder(spark, data_dir).daily_bars()
    store = Outputs.fresh(spark, "round-trip").store
    store.save(bars)
    store.save(bars.filter(F.col("ticker") == rerun_ticker))
    SummaryCsv(spark, store.path).replace(
        summaries.get_last_non_null_values(bars, ["close", "volume"])
    )
    return store.load()


def load_ticker(
    spark: SparkSession, data_dir: str, ticker: str = CHARTED_TICKER
) -> DataFrame:
    """Save the enriched history of all tickers, then load a single ticker."""
    store = Outputs.fresh(spark, "load-ticker").store
    store.save(enrich(DataFolder(spark, data_dir).daily_bars()))
    return store.load_ticker(ticker)


def indicator_panel(
    spark: SparkSession, data_dir: str, ticker: str = CHARTED_TICKER
) -> DataFrame:
    """Save the enriched history of all tickers, then build one ticker's chart data from the store."""
    return summaries.indicator_panels(load_ticker(spark, data_dir, ticker))


def ticker_summary(
    spark: SparkSession, data_dir: str, updated_at: datetime | None = HISTORY_UPDATED_AT
) -> DataFrame:
    """Write the dashboard summary to CSV and read it back."""
    summary_csv = Outputs.fresh(spark, "summary").summary
    summary_df = summaries.build_ticker_summary(
        enrich(DataFolder(spark, data_dir).daily_bars())
    )
    summary_csv.replace(summary_df.drop(*summaries.COVERAGE_COLUMNS), updated_at)
    return summary_csv.read()


def upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned feed into the stored history and return each bar with its merge action."""
    inputs = DataFolder(spark, data_dir)
    store = Outputs.fresh(spark, "upsert", STORE_BUCKETS).store
    store.replace(inputs.daily_bars().withColumn("action", F.lit("kept")))
    maintenance.upsert_bars(store, clean_bars(inputs.quote_feed()))
    return store.load()


def extend_store(
    spark: SparkSession, data_dir: str, boundaries: Sequence[date] = LOAD_BOUNDARIES
) -> DataFrame:
    """Build an enriched store incrementally, with one load per boundary date and a final load for the rest."""
    bars = DataFolder(spark, data_dir).daily_bars()
    outputs = Outputs.fresh(spark, "extend", STORE_BUCKETS)
    for boundary in boundaries:
        extension.extend_store(bars.filter(F.col("date") <= boundary), outputs)
        bars = bars.filter(F.col("date") > boundary)
    extension.extend_store(bars, outputs)
    return outputs.store.load()


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all deliveries to a table, compact it, and return per-ticker counts before and after."""
    table = Outputs.fresh(spark, "compact").table("quotes")
    table.append(
        parse_usable_quotes(DataFolder(spark, data_dir).quote_feed().drop("adj_close"))
    )
    return maintenance.compact(table)


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back every bar's revision history, with the validity interval of each revision."""
    table = Outputs.fresh(spark, "revisions").table("bar_revisions")
    table.replace(
        history.bar_revisions(
            parse_usable_quotes(DataFolder(spark, data_dir).quote_feed())
        )
    )
    return table.read()


def bars_known_at(
    spark: SparkSession, data_dir: str, moment: datetime = AUDIT_TIMESTAMP
) -> DataFrame:
    """Return a point-in-time snapshot of the bars as of ``moment``; ``valid_to`` is when a bar was next revised."""
    return history.known_at(
        history.bar_revisions(
            parse_usable_quotes(DataFolder(spark, data_dir).quote_feed())
        ),
        moment,
    )


def back_adjust_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust the stored history for splits and dividends."""
    inputs = DataFolder(spark, data_dir)
    return back_adjust(inputs.daily_bars(), inputs.corporate_actions())

"""Queries for reports and charts at the ticker, watchlist and market level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import market, summaries, watchlists
from marketbars.operators.indicators import enrich, enrich_latest
from marketbars.sources.inputs import DataFolder


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest close, returns, RSI and volume ratio, along with their staleness."""
    return summaries.latest_snapshot(enrich(DataFolder(spark, data_dir).daily_bars()))


def rebase_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase each ticker's close prices to start at 100."""
    return summaries.rebase_prices(DataFolder(spark, data_dir).daily_bars())


def indicator_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the close, moving averages, Bollinger bands and RSI for each ticker's last 180 days."""
    return summaries.indicator_panels(enrich(DataFolder(spark, data_dir).daily_bars()))


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars with period returns."""
    return summaries.resample_bars(DataFolder(spark, data_dir).daily_bars())


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's volatility, worst daily return and maximum drawdown."""
    return summaries.risk_summary(DataFolder(spark, data_dir).daily_bars())


def active_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tickers in each watchlist that have a signal on their latest bar."""
    inputs = DataFolder(spark, data_dir)
    return watchlists.active_signals(
        enrich_latest(inputs.daily_bars()), inputs.watchlists()
    )


def returns_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date-by-ticker matrix of daily returns for each watchlist."""
    inputs = DataFolder(spark, data_dir)
    return watchlists.build_return_matrices(inputs.daily_bars(), inputs.watchlists())


def watchlist_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weight index with a base of 100 for each watchlist."""
    inputs = DataFolder(spark, data_dir)
    return watchlists.compute_watchlist_index(inputs.daily_bars(), inputs.watchlists())


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts of advancers, decliners, uptrending tickers, high-volume tickers and signals."""
    return market.compute_market_breadth(
        enrich(DataFolder(spark, data_dir).daily_bars())
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top ten gainers, losers and volume spikes."""
    return market.rank_top_movers(enrich(DataFolder(spark, data_dir).daily_bars()))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of daily returns, per month and overall."""
    return market.approx_return_quantiles(DataFolder(spark, data_dir).daily_bars())

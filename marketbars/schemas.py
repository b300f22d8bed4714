"""Column names and explicit schemas for the input tables."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

from marketbars.errors import MissingColumnsError

PRICES = ("open", "high", "low", "close")
VALUES = (*PRICES, "volume")
BAR_KEY = ("ticker", "date")
BAR_COLUMNS = (*BAR_KEY, *VALUES)
CROSSES = ("golden_cross", "death_cross")
SIGNALS = (*CROSSES, "rsi_oversold", "rsi_overbought")

QUOTE_FEED = (
    "seq bigint, delivery_id bigint, received_at timestamp, ticker string, date string, "
    "open string, high string, low string, close string, adj_close string, volume string"
)
DELIVERIES = "delivery_id bigint, requested_at timestamp, lookback string, tickers array<string>, error_text string"
QUOTE_FILES = "file_id bigint, file_name string, received_at timestamp, body string"
DAILY_BARS = "ticker string, date date, open double, high double, low double, close double, volume bigint"
CORPORATE_ACTIONS = "ticker string, ex_date date, kind string, amount double"
WATCHLISTS = "list_id bigint, ticker string"


def has_column(df: DataFrame, name: str) -> bool:
    """Return whether ``df`` has the column, matching case-insensitively as Spark does."""
    return name.lower() in (column.lower() for column in df.columns)


def get_existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the subset of ``names`` that are columns of ``df``."""
    return [name for name in names if has_column(df, name)]


def get_windowed_columns(df: DataFrame, indicator: str) -> list[str]:
    """Return the columns named ``<indicator>_<window>``, such as ``sma_20``, shortest window first."""
    names = [
        name.lower()
        for name in df.columns
        if re.fullmatch(f"{indicator}_[0-9]+", name.lower())
    ]
    return sorted(names, key=lambda name: int(name.rpartition("_")[2]))


def rsi_column(df: DataFrame) -> str | None:
    return next(iter(get_windowed_columns(df, "rsi")), None)


def require_columns(df: DataFrame, required: Iterable[str] = BAR_COLUMNS) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnsError`` listing every missing required column."""
    missing = sorted(name for name in required if not has_column(df, name))
    if missing:
        raise MissingColumnsError(f"Missing required columns: {', '.join(missing)}")
    return df

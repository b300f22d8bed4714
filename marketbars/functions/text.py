"""Column expressions for ticker symbols and other strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketbars.settings import EXCHANGE_SUFFIX


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or contains only spaces."""
    return text.isNull() | (F.trim(text) == "")


def label(ticker: Column | str) -> Column:
    """Return the ticker's display label for reports, without the exchange suffix."""
    return F.replace(ticker, F.lit(EXCHANGE_SUFFIX), F.lit(""))

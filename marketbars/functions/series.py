"""Window specs for daily time series.

A series has at most one row per date, so its length is bounded (about 25,000 sessions per century)
regardless of table size. Partitioning a window by series is therefore safe from skew. Raw quotes
have no such bound and are deduplicated to one row per date before these windows are applied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SeriesKey:
    """Partition columns that identify a series. Window frames are measured in bars, not calendar days."""

    keys: tuple[str, ...]

    @property
    def by_date(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("date")

    @property
    def so_far(self) -> WindowSpec:
        return self.by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def whole(self) -> WindowSpec:
        """Unbounded window over the series, ordered like the other windows so that they share one sort."""
        return self.by_date.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def last(self, num_bars: int) -> WindowSpec:
        """Return a trailing window of ``num_bars`` ending at the current bar; shorter at the start of a series."""
        return self.by_date.rowsBetween(1 - num_bars, Window.currentRow)

    def before(self, num_bars: int) -> WindowSpec:
        return self.by_date.rowsBetween(-num_bars, -1)

    def after(self, num_bars: int) -> WindowSpec:
        return self.by_date.rowsBetween(1, num_bars)

    def previous(self, column: Column | str, offset: int = 1) -> Column:
        return F.lag(column, offset).over(self.by_date)

    def following(self, column: Column | str, offset: int = 1) -> Column:
        return F.lead(column, offset).over(self.by_date)

    def bar_number(self) -> Column:
        """Return the 1-based row number of each bar within its series."""
        return F.row_number().over(self.by_date).cast("bigint")


TICKER = SeriesKey(("ticker",))
WATCHLIST = SeriesKey(("list_id",))
# Unpartitioned series, for tables already aggregated to one row per date.
MARKET = SeriesKey(())


def last_valid(name: str) -> Column:
    """Aggregate a column to its latest non-null value, keeping the column name."""
    return F.max_by(name, date_if_valid(name)).alias(name)


def date_if_valid(name: str) -> Column:
    """Return ``date`` where the given column is non-null, otherwise null."""
    return F.when(F.isnotnull(name), F.col("date"))

"""Run settings: indicator windows, thresholds and the date range to ingest."""

from __future__ import annotations

import calendar
import re
import tomllib
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path

# Thresholds shared by the quality checks and the reports.
JUMP_THRESHOLD = 0.5
HEAVY_VOLUME_RATIO = 1.5
STRONG_CORRELATION = 0.7
MIN_OBSERVATIONS = 50
PANEL_DAYS = 180
SESSIONS_PER_YEAR = 252

# The exchange's ticker suffix, and the local time of the daily run, after market close.
EXCHANGE_SUFFIX = ".SA"
DAILY_RUN_TIME = time(18, 30, tzinfo=timezone(timedelta(hours=-3)))

DEFAULT_LOOKBACK = "2y"


@dataclass(frozen=True)
class IndicatorSettings:
    """Indicator window lengths (in bars) and thresholds. Column names are derived from the window lengths."""

    short_window: int = 20
    long_window: int = 50
    rsi_window: int = 14
    band_window: int = 20
    volume_window: int = 20
    band_width: float = 2.0
    oversold_below: float = 30.0
    overbought_above: float = 70.0

    def __post_init__(self) -> None:
        if not all(isinstance(length, int) and length >= 1 for length in self._windows):
            raise ValueError(f"Window lengths must be whole numbers from 1 up: {self}")
        if self.short_window >= self.long_window:
            raise ValueError(f"short_window must be below long_window: {self}")

    @classmethod
    def from_toml(cls, path: str | Path) -> IndicatorSettings:
        """Read the ``[indicators]`` table of a TOML file; missing keys keep their defaults."""
        return cls(
            **tomllib.loads(Path(path).read_text(encoding="utf-8")).get(
                "indicators", {}
            )
        )

    @property
    def _windows(self) -> tuple[int, ...]:
        return (
            self.short_window,
            self.long_window,
            self.rsi_window,
            self.band_window,
            self.volume_window,
        )

    @property
    def memory(self) -> int:
        """The number of preceding bars that can affect a bar's indicators, excluding cumulative return."""
        return max(self._windows)

    @property
    def short_sma(self) -> str:
        return f"sma_{self.short_window}"

    @property
    def long_sma(self) -> str:
        return f"sma_{self.long_window}"

    @property
    def rsi(self) -> str:
        return f"rsi_{self.rsi_window}"

    @property
    def volume_sma(self) -> str:
        return f"volume_sma_{self.volume_window}"


DEFAULTS = IndicatorSettings()


@dataclass(frozen=True)
class Period:
    """The half-open date range ``after < date <= through``."""

    after: date
    through: date

    @classmethod
    def ending(cls, through: date, lookback: str = DEFAULT_LOOKBACK) -> Period:
        """Return the period ending on ``through`` for a lookback such as ``5d``, ``3mo``, ``2y``, ``ytd`` or ``max``."""
        if lookback == "max":
            return cls(date.min, through)
        if lookback == "ytd":
            return cls(date(through.year - 1, 12, 31), through)
        match = re.fullmatch(r"([1-9][0-9]*)(d|mo|y)", lookback)
        if not match:
            raise ValueError(
                f"Unknown look-back {lookback!r}; use forms such as 5d, 3mo, 2y, ytd or max"
            )
        count, unit = int(match[1]), match[2]
        if unit == "d":
            return cls(through - timedelta(days=count), through)
        return cls(
            _subtract_months(through, count * 12 if unit == "y" else count), through
        )


def run_cutoff(run_date: date) -> datetime:
    """Return the UTC timestamp at which the scheduled run for ``run_date`` reads the feed."""
    return datetime.combine(run_date, DAILY_RUN_TIME).astimezone(timezone.utc)


def _subtract_months(day: date, months: int) -> date:
    year, month_index = divmod(day.year * 12 + day.month - 1 - months, 12)
    month = month_index + 1
    return date(year, month, min(day.day, calendar.monthrange(year, month)[1]))

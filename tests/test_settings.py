from datetime import date, datetime, timezone

import pytest

from marketbars.settings import IndicatorSettings, Period, run_cutoff


@pytest.mark.parametrize(
    ("through", "lookback", "after"),
    [
        (date(2025, 3, 31), "2y", date(2023, 3, 31)),
        (date(2024, 2, 29), "1y", date(2023, 2, 28)),
        (date(2025, 3, 31), "1mo", date(2025, 2, 28)),
        (date(2025, 1, 15), "3mo", date(2024, 10, 15)),
        (date(2025, 1, 2), "5d", date(2024, 12, 28)),
        (date(2025, 3, 31), "ytd", date(2024, 12, 31)),
        (date(2025, 3, 31), "max", date.min),
    ],
)
def test_period_start_is_computed_from_lookback(through, lookback, after):
    assert Period.ending(through, lookback) == Period(after, through)


def test_rejects_unknown_lookback():
    with pytest.raises(ValueError, match="2 years"):
        Period.ending(date(2025, 1, 1), "2 years")


def test_run_cutoff_is_after_market_close():
    assert run_cutoff(date(2025, 3, 29)) == datetime(
        2025, 3, 29, 21, 30, tzinfo=timezone.utc
    )


def test_settings_load_from_toml_and_derive_column_names(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text("[indicators]\nshort_window = 10\nrsi_window = 7\n")
    settings = IndicatorSettings.from_toml(path)
    assert (settings.short_sma, settings.long_sma, settings.rsi) == (
        "sma_10",
        "sma_50",
        "rsi_7",
    )


@pytest.mark.parametrize(
    "changes", [{"rsi_window": 0}, {"band_window": 2.5}, {"short_window": 50}]
)
def test_rejects_invalid_window_sizes(changes):
    with pytest.raises(ValueError):
        IndicatorSettings(**changes)

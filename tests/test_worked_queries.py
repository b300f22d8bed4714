"""Check the built-in queries on small inputs against hand-computed results.

Dates are written as day offsets from Monday 1 January 2024, and timestamps as minutes after ``NOON``.
"""

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from marketbars import schemas
from marketbars.queries import cleaning, ingest, quality, reports, signals, storage
from tests.building import (
    FIRST_DAY,
    NOON,
    make_arrow_table,
    bar_rows,
    day,
    add_sequence_numbers,
    make_quote_row,
)

FUND_AND_CORRELATED_STOCK_BARS = [
    *bar_rows("FUND", [100, 110, 99]),
    *bar_rows("A", [100, 121, 98.01]),
]
TWO_CONSTITUENT_TABLES = {
    "daily_bars": [
        *bar_rows("B.SA", [10, None, 5]),
        *bar_rows("A.SA", [10, 11, 22]),
        *bar_rows("LONE", [1]),
    ],
    "watchlists": [
        (1, "B.SA"),
        (1, "A.SA"),
        (1, "A.SA"),
        (1, "LONE"),
        (1, None),
        (2, "LONE"),
    ],
}


def plain(value):
    if isinstance(value, datetime):
        return (value - NOON) / timedelta(minutes=1)
    if isinstance(value, date):
        return (value - FIRST_DAY).days
    return round(value, 6) if isinstance(value, float) else value


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, *args, **tables):
        for name, rows in tables.items():
            table = make_arrow_table(
                add_sequence_numbers(rows) if name == "quote_feed" else rows,
                getattr(schemas, name.upper()),
            )
            pq.write_table(table, tmp_path / f"{name}.parquet")
        result = query(spark, str(tmp_path), *args).toArrow().to_pylist()
        return sorted(tuple(map(plain, row.values())) for row in result)

    return run_query


def test_ticker_counts(run):
    quotes = [
        make_quote_row("A", 0, 1),
        make_quote_row("A", 0, 1, 5, delivery_id=2),
        make_quote_row("A", 3, 1),
        make_quote_row("a", 1, 1),
    ]
    assert run(
        ingest.ticker_counts,
        quote_feed=[*quotes, make_quote_row("A", 9, None, 60, volume=None)],
    ) == [
        ("A", 3, 2, 2, 0, 3, 5),
        ("a", 1, 1, 1, 1, 1, 0),
    ]


def test_delivery_audit(run):
    requests = [
        (1, ["A", "A", "B"], None),
        (2, ["A"], "timeout"),
        (3, ["A"], None),
        (4, ["A"], None),
    ]
    quotes = [
        make_quote_row("A", 0, 1, 1, delivery_id=delivery_id)
        for delivery_id in (1, 3, 5)
    ] + [make_quote_row("B", 0, None, 3, volume=None)]
    deliveries = [
        (delivery_id, NOON, "2d", tickers, error)
        for delivery_id, tickers, error in requests
    ]
    assert run(ingest.delivery_audit, quote_feed=quotes, deliveries=deliveries) == [
        (1, "partial", 2, ["B"], 2, 1, 180),
        (2, "failed", 1, ["A"], 0, 0, None),
        (3, "complete", 1, [], 1, 1, 60),
        (4, "no_data", 1, ["A"], 0, 0, None),
        (5, "unlogged", None, None, 1, 1, None),
    ]


def test_fill_prices(run):
    quotes = [
        make_quote_row("A", 0, 1, open=None),
        make_quote_row("A", 1, 2),
        make_quote_row("A", 5, 3, high="n/a"),
        make_quote_row("B", 0, 1, low=None),
    ]
    assert run(cleaning.fill_prices, quote_feed=quotes) == [
        ("A", 0, "open", 2, 1, "backward"),
        ("A", 5, "high", 2, 1, "forward"),
        ("B", 0, "low", None, None, "none"),
    ]


def test_unpriced_tickers(run):
    superseded_quote = make_quote_row("B", 0, 1)
    fillable_quotes = [make_quote_row("A", 0, 1, low=None), make_quote_row("A", 1, 1)]
    quotes = [
        superseded_quote,
        make_quote_row("B", 0, 1, 5, low=None, open=None),
        make_quote_row("B", 2, 1, low="inf", open="x"),
        *fillable_quotes,
    ]
    assert run(cleaning.unpriced_tickers, quote_feed=quotes) == [
        ("B", ["low", "open"], 2, 0, 2)
    ]


def test_bars_known_at(run):
    quotes = [
        make_quote_row("A", 0, close, minutes)
        for close, minutes in [(1, 0), (2, 10), (2, 12), (3, 20)]
    ]
    as_of = NOON + timedelta(minutes=15)
    assert run(
        storage.bars_known_at,
        as_of,
        quote_feed=[*quotes, make_quote_row("LATER", 0, 1, 16)],
    ) == [("A", 0, 2, 2, 2, 2, 2, 100, 10, 20)]


def test_back_adjust_history(run):
    actions = [("A", day(1), "split", 2.0)] * 2 + [
        ("A", day(2), "dividend", 10.0),
        ("A", day(9), "split", 5.0),
    ]
    assert run(
        storage.back_adjust_history,
        daily_bars=bar_rows("A", [100, 50, 41]),
        corporate_actions=actions,
    ) == [
        ("A", 0, 40, 40, 40, 40, 100, 0.4),
        ("A", 1, 40, 40, 40, 40, 100, 0.8),
        ("A", 2, 41, 41, 41, 41, 100, 1),
    ]


def test_explain_jumps(run):
    history = bar_rows("A", [100, 25, 25, 250, 25, 25, 60])
    actions = [("A", day(1), "split", 4.0)] * 2
    assert run(
        quality.explain_jumps, daily_bars=history, corporate_actions=actions
    ) == [
        ("A", 1, 25, 100, 4, "split"),
        ("A", 3, 250, 25, None, "bad_tick"),
        ("A", 4, 25, 250, None, "rebound"),
        ("A", 6, 60, 25, None, "unexplained"),
    ]


def test_bar_rule_violations(run):
    violations = run(
        quality.bar_rule_violations,
        daily_bars=[("A", day(0), 5, 4, 6, 0, -1), ("B", day(0), 1, 2, 1, 2, 0)],
    )
    rules = "close_outside_range high_below_low negative_volume non_positive_price open_outside_range".split()
    assert violations == [("A", 0, 5, 4, 6, 0, -1, rule) for rule in rules]


def test_missing_sessions(run):
    trading_days_by_ticker = {"A": (0, 6), "B": (1, 2, 4, 9)}
    history = [
        bar_rows(ticker, [1], first_day=day_offset)[0]
        for ticker, days in trading_days_by_ticker.items()
        for day_offset in days
    ]
    assert run(quality.missing_sessions, daily_bars=history) == [
        ("A", 1, 4, 3),
        ("B", 6, 6, 1),
    ]


def test_stale_price_runs(run):
    history = bar_rows(
        "A", [1, 1, 1, 1, 2, 2, None, 2, 2, 2, 3, 3, 3, 3, 3], [0] * 6 + [9] * 9
    )
    assert run(quality.stale_price_runs, daily_bars=history) == [
        ("A", 4, 9, 5, 2, 2, False),
        ("A", 10, 14, 5, 3, 0, True),
    ]


def test_reconcile_feed(run):
    quotes = [
        make_quote_row("A", day_offset, close)
        for day_offset, close in [(1, 1.004), (2, 1), (4, None), (5, 1.01), (7, 1)]
    ]
    history = bar_rows("A", [1, 1, None, 1, 1, 1, 1])
    assert run(
        quality.reconcile_feed,
        daily_bars=history,
        quote_feed=[*quotes, make_quote_row("A", 6, 1, volume="7")],
    ) == [
        ("A", 2, "only_in_feed", 1, None, 100, None),
        ("A", 3, "only_in_store", None, 1, None, 100),
        ("A", 4, "close_missing", None, 1, 100, 100),
        ("A", 5, "close_differs", 1.01, 1, 100, 100),
        ("A", 6, "volume_differs", 1, 1, 7, 100),
    ]


def test_crossover_trades(run):
    """After a flat start, the short SMA exceeds the long SMA while the deviations from that price sum to more than 0."""
    assert run(
        signals.crossover_trades, daily_bars=bar_rows("A", [10] * 20 + [12, 11, 6, 15])
    ) == [
        ("A", 20, 12, 22, 6, 2, -50),
        ("A", 23, 15, None, None, None, None),
    ]


def test_crossover_window_sweep(run):
    expected_by_short_window = {5: (1, 0, 1, 0.5), 10: (0, 0, 0, 1), 20: (0, 0, 0, 1)}
    assert run(
        signals.crossover_window_sweep, daily_bars=bar_rows("A", [10] * 5 + [20, 10])
    ) == [
        ("A", short_window, long_window, *metrics)
        for short_window, metrics in expected_by_short_window.items()
        for long_window in (50, 100, 200)
    ]


def test_band_breakouts(run):
    """Eight closes of 10 and one that differs by 9 have a sample standard deviation of 3."""
    history = [
        *bar_rows("A", [10] * 8 + [19, 40], [100] * 8 + [1_000] * 2),
        *bar_rows("B", [10] * 8 + [1]),
    ]
    assert run(signals.band_breakouts, daily_bars=history) == [
        ("A", 8, "above", 19, 1.1667, 5, True),
        ("B", 8, "below", 1, -0.1667, 1, False),
    ]


def test_rsi_zone_episodes(run):
    assert run(
        signals.rsi_zone_episodes, daily_bars=bar_rows("A", [10, 9, 8, 9, 18, 28])
    ) == [
        ("A", "overbought", 4, 5, 2, 90.91, True),
        ("A", "oversold", 1, 2, 2, 0, False),
    ]


def test_signal_forward_returns(run):
    assert run(
        signals.signal_forward_returns, daily_bars=bar_rows("A", [10, 5, 10, 11])
    ) == [
        ("all_bars", 1, 3, 20, 10, 0.666667),
        ("rsi_oversold", 1, 1, 100, 100, 1),
    ]


def test_latest_snapshot(run):
    history = [
        *bar_rows("A", [8, 4, 6], [100, 100, 400]),
        *bar_rows("B", [5]),
        *bar_rows("C", [4, 0, 2]),
    ]
    assert run(reports.latest_snapshot, daily_bars=history) == [
        ("A", 2, 0, 6, 50, -25, 33.33, 2, 2),
        ("B", 0, 2, 5, None, None, None, 1, None),
        ("C", 2, 0, 2, -100, -100, 33.33, 1, 2),
    ]


def test_rebase_prices(run):
    assert run(
        reports.rebase_prices,
        daily_bars=[*bar_rows("A.SA.SA", [8, 10, 6]), *bar_rows("z.sa", [0, 1])],
    ) == [
        *[
            ("A.SA.SA", "A", day_offset, level)
            for day_offset, level in enumerate([100, 125, 75])
        ],
        *[("z.sa", "z.sa", day_offset, None) for day_offset in range(2)],
    ]


def test_resample_bars(run):
    history = [
        ("A", day(0), 1, 5, 1, 2, 10),
        ("A", day(4), 3, 4, 0, 4, 20),
        ("A", day(31), 5, 6, 5, 6, 7),
    ]
    assert run(reports.resample_bars, daily_bars=history) == [
        ("A", "month", 0, 1, 5, 0, 4, 30, 2, None),
        ("A", "month", 31, 5, 6, 5, 6, 7, 1, 50),
        ("A", "week", 0, 1, 5, 0, 4, 30, 2, None),
        ("A", "week", 28, 5, 6, 5, 6, 7, 1, 50),
    ]


def test_risk_summary(run):
    """Returns of -50% and 100% have a sample variance of 11,250."""
    assert run(
        reports.risk_summary,
        daily_bars=[*bar_rows("A", [100, 50, 100]), *bar_rows("B", [1, 2])],
    ) == [
        ("A", round((11_250 * 252) ** 0.5, 6), -50, -50, 0, 1, 2),
        ("B", None, 100, 0, None, None, None),
    ]


def test_active_signals(run):
    closes = {
        "DOWN": [10, 9],
        "UP": [10, 9, 20],
        "CROSS": [10] * 20 + [9],
        "RALLY": [10, *range(9, 24)],
    }
    watchlists = [
        (1, "DOWN"),
        (1, "DOWN"),
        (1, "CROSS"),
        (1, "RALLY"),
        (1, None),
        (2, "UP"),
        (2, "down"),
    ]
    history = [row for ticker in closes for row in bar_rows(ticker, closes[ticker])]
    assert run(reports.active_signals, daily_bars=history, watchlists=watchlists) == [
        (1, "death_cross", ["CROSS"], 1),
        (1, "rsi_oversold", ["CROSS", "DOWN"], 2),
        (2, "rsi_overbought", ["UP"], 1),
    ]


def test_returns_pivot(run):
    assert run(reports.returns_pivot, **TWO_CONSTITUENT_TABLES) == [
        (1, 1, ["A", "B"], [10, None]),
        (1, 2, ["A", "B"], [100, -50]),
    ]


def test_watchlist_index(run):
    assert run(reports.watchlist_index, **TWO_CONSTITUENT_TABLES) == [
        (1, 1, 1, 10, 110),
        (1, 2, 2, 25, 137.5),
    ]


def test_market_breadth(run):
    history = [
        *bar_rows("A", [10, 9, 18], [100, 100, 1_000]),
        *bar_rows("B", [5, 5, 4]),
    ]
    assert run(reports.market_breadth, daily_bars=history) == [
        (0, 2, 0, 0, 0, 0, 0, 0, 0, 0, 0, None, 0),
        (1, 2, 0, 1, 1, 0, 0, 0, 0, 1, 0, -5, -1),
        (2, 2, 1, 1, 0, 0, 1, 0, 0, 1, 1, 40, -1),
    ]


def test_top_movers(run):
    tied_rows = [row for i in range(11) for row in bar_rows(f"T{i:02}", [100, 110])]
    assert run(
        reports.top_movers,
        daily_bars=[
            *tied_rows,
            *bar_rows("Z", [1, 2]),
            *bar_rows("L", [10, 5], [100, 900]),
        ],
    ) == [
        (1, "gainers", 1, "Z", 100, 2),
        *[(1, "gainers", i + 2, f"T{i:02}", 10, 110) for i in range(9)],
        (1, "losers", 1, "L", -50, 5),
        (1, "volume", 1, "L", 1.8, 5),
    ]

"""Extend the smallest sample tables with edge-case rows. All added rows, including malformed ones, are synthetic."""

import math
from datetime import date, datetime, timedelta, timezone
from itertools import cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.building import (
    FIRST_DAY,
    bar_rows,
    closes_from,
    add_sequence_numbers,
    make_quote_row,
)

EDGE_CASE_TICKERS = [
    "007",
    "7",
    " PAD.SA ",
    "a/b%20c",
    "X.SA.SA",
    'Q"U,OTE',
    "[G]{L}*?",
    "Ünï.SA",
    "ｚ.SA",
    "😀.SA",
]
EDGE_CASE_NUMBERS = [
    "1e999",
    "12d",
    "0x1p3",
    "\t5",
    "5\n",
    ".5",
    "5.",
    "+.5e1",
    "-0",
    "1e-400",
    "٣",
    "1_000",
    "- 1",
    "0",
]
EDGE_CASE_DATES = [
    "2024-1-5",
    "2024-01-05 ",
    "2024-01-05T00",
    "2023-02-29",
    "2024-02-29",
    "2023-03-31",
    "2025-04-01",
    None,
]

_EXTRA_ID_START = 900_000_000
_EVENT_TIME = datetime(2025, 3, 30, 21, 30, tzinfo=timezone.utc)
_HEADER = "Date,Open,High,Low,Close,Volume,ticker"


def write_edge_case_tables(sample_dir, folder):
    for name, make_extra_rows in _EXTRA_ROW_BUILDERS.items():
        sample = pq.read_table(Path(sample_dir) / f"{name}.parquet")
        combined = pa.concat_tables(
            [
                sample,
                pa.Table.from_pylist(make_extra_rows(sample.schema), sample.schema),
            ]
        )
        shuffled = combined.take(
            np.random.default_rng(0).permutation(combined.num_rows)
        )
        pq.write_table(shuffled, Path(folder) / f"{name}.parquet")


def _make_quote_feed_rows(schema):
    quotes = [
        make_quote_row(ticker, i, 10 + i % 3)
        for ticker in EDGE_CASE_TICKERS
        for i in range(4)
    ]
    quotes += [
        make_quote_row("JUNK", i, text, volume=text, adj_close="2")
        for i, text in enumerate(EDGE_CASE_NUMBERS)
    ]
    quotes += [
        make_quote_row("DATES", 0, 5, date=text)
        for text in [*EDGE_CASE_DATES, "0001-01-01", "9999-12-31"]
    ]
    quotes += [
        make_quote_row("RESTATED", 0, close, minutes)
        for minutes, close in enumerate([1, 1, 2, None, None, 1])
    ]
    quotes += [
        make_quote_row("RESTATED", 0, 9, minutes=5),
        make_quote_row("RESTATED", 1, 3, volume="-12.7"),
    ]
    quotes += [
        make_quote_row("NO_OPEN", 0, 4, open="n/a", minutes=1),
        make_quote_row("NO_OPEN", 0, 4),
    ]
    quotes += [
        make_quote_row("HOLLOW", 0, None, volume=None, adj_close="1"),
        make_quote_row("  ", 0, 1),
        make_quote_row(None, 0, 1),
    ]
    quotes += [
        make_quote_row(
            "CUTOFF", i, 1, received_at=_EVENT_TIME + timedelta(microseconds=i)
        )
        for i in (0, 1)
    ]
    quotes += [make_quote_row("EXPIRES", 0, 1, date="2023-03-30")]
    quotes += [
        make_quote_row(
            ticker,
            0,
            1,
            delivery_id=_EXTRA_ID_START,
            received_at=_EVENT_TIME + timedelta(minutes=15, microseconds=delay_us),
        )
        for ticker, delay_us in (("ON_TIME", 0), ("JUST_LATE", 1))
    ]
    return add_sequence_numbers(quotes, _EXTRA_ID_START)


def _make_delivery_rows(schema):
    requests = [
        (["ON_TIME", "JUST_LATE", None, "NEVER", "NEVER", ""], None),
        ([], None),
        ([None], ""),
        (["7"], "down"),
    ]
    return [
        dict(
            delivery_id=_EXTRA_ID_START + i,
            requested_at=_EVENT_TIME,
            lookback="2d",
            tickers=tickers,
            error_text=error,
        )
        for i, (tickers, error) in enumerate(requests)
    ]


def _make_quote_file_rows(schema):
    bodies = [
        *(
            None,
            "",
            "\ufeff",
            "\n\n",
            _HEADER,
            f"{_HEADER}\r\n\r\n",
            f"\n{_HEADER}\n",
            f"{_HEADER}\n \n",
        ),
        f"{_HEADER},close\n2024-01-02,1,2,0.5,1.5,10.9,007,99,surplus\n\n2024-01-03,1\n,,,,,,\n2024-01-04,,,,,,007",
        "\ufeff TICKER , volume,close,low,high,open,date\r\n"
        " PAD.SA ,x,1e2,,nan, 3 ,2024-01-02\r\n ,1,1,1,1,1,2024-01-02",
        f"{_HEADER}\n2024-01-02,1,1,1,1,1,007\n 2024-01-03,1,1,1,1,1,007\n",
        f"{_HEADER}\n2024-01-02,7,7,7,7,7,007\n2024-01-02,8,8,8,8,8,007\n",
        "ticker,close\n007,1\n",
    ]
    return [
        dict(
            file_id=_EXTRA_ID_START + i,
            file_name="same.csv",
            received_at=_EVENT_TIME,
            body=body,
        )
        for i, body in enumerate(bodies)
    ]


def _make_wide_quote_rows(schema):
    values = [(math.inf,) * 5, (math.nan,) * 5, (None,) * 5]
    values += [(1, 2, 0.5, 1.5, -7.9), (1, 1, 1, 1, 1e30), (2, 2, 2, None, None)]
    return [
        {
            "seq": _EXTRA_ID_START + i,
            "download_id": _EXTRA_ID_START,
            "date": FIRST_DAY + timedelta(days=i % 4),
            schema.names[-1]: dict(
                zip(("open", "high", "low", "close", "volume"), bar)
            ),
        }
        for i, bar in enumerate(values)
    ]


def _make_daily_bar_rows(schema):
    rng = np.random.default_rng(1)
    start_day = (date(2022, 7, 1) - FIRST_DAY).days
    shared_returns = rng.normal(0, 2, 150)
    series = [
        bar_rows("LONE", [5], first_day=start_day),
        bar_rows("FLAT", [10.1] * 70, [0] * 70, start_day),
        bar_rows(
            "ZERO",
            [0, 0, 5, 0, 5, 6, -3, -1, 4],
            [-5, 5, 0, 2**40, 1, 2, 3, 4, 5],
            start_day,
        ),
        bar_rows("RALLY", range(1, 80), first_day=start_day),
        bar_rows("STEADY", [8 * 1.25**i for i in range(6)] + [3], first_day=start_day),
        bar_rows(
            "ANCIENT", closes_from(rng.normal(0, 1, 1500)), first_day=start_day - 1400
        ),
        *[
            bar_rows(
                ticker,
                closes_from(sign * shared_returns + rng.normal(0, 0.2 * i + 0.1, 150)),
                first_day=start_day,
            )
            for i, (ticker, sign) in enumerate(
                zip(EDGE_CASE_TICKERS, cycle((1, 1, -1)))
            )
        ],
    ]
    return [dict(zip(schema.names, row)) for rows in series for row in rows]


def _make_corporate_action_rows(schema):
    actions = [
        *[
            ("split", amount, 3)
            for amount in (2.0, 2.0, 3.0, 0.0, -1.0, math.nan, math.inf, None)
        ],
        *[("dividend", 1.0, offset) for offset in (-5, 0, 2, 5, 6, 8, 9)],
        *(
            ("dividend", 5.0, 5),
            ("Split", 2.0, 4),
            ("split", 0.5, 8),
            ("split", 4.0, 9),
        ),
    ]
    rows = [
        ("ZERO", date(2022, 7, 1) + timedelta(days=offset), kind, amount)
        for kind, amount, offset in actions
    ]
    rows += [("ZERO", None, "split", 2.0), ("NONE", FIRST_DAY, "split", 2.0)]
    return [dict(zip(schema.names, row)) for row in rows]


def _watchlists(schema):
    ticker_lists = [
        [*EDGE_CASE_TICKERS, "007", None, "ANCIENT", "ZUQIX11.SA"],
        [
            "LONE",
            "FLAT",
            "ZERO",
            "RALLY",
            "STEADY",
            "ANCIENT",
            "JUNK",
            "DATES",
            "RESTATED",
            "CUTOFF",
            "EXPIRES",
        ],
        *([None], ["", "  ", "HOLLOW"], ["NO_OPEN"], ["LONE"]),
    ]
    return [
        dict(list_id=list_id, ticker=ticker)
        for list_id, tickers in enumerate(ticker_lists, _EXTRA_ID_START)
        for ticker in tickers
    ]


_EXTRA_ROW_BUILDERS = {
    "quote_feed": _make_quote_feed_rows,
    "deliveries": _make_delivery_rows,
    "quote_files": _make_quote_file_rows,
    "wide_quotes": _make_wide_quote_rows,
    "daily_bars": _make_daily_bar_rows,
    "corporate_actions": _make_corporate_action_rows,
    "watchlists": _watchlists,
}

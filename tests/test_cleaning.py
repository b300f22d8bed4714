"""Tests for quote parsing, collection and cleaning. The malformed values are synthetic test data."""

import math
from datetime import date

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from marketbars.errors import MissingColumnsError
from marketbars.functions.parsing import parse_date, parse_number, parse_volume
from marketbars.operators import cleaning
from marketbars.sources.inputs import create_watchlist
from tests.building import (
    column,
    day,
    feed,
    make_df,
    make_quote_row,
    collect_sorted_tuples,
)
from tests.comparing import assert_same_rows


def apply_parser(spark, parser, texts):
    df = make_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", parser(F.col("text"))).collect())


def test_parse_number_accepts_only_finite_decimals(spark):
    expected = {"2.5": 2.5, " +1e2 ": 100.0, "-.5": -0.5, "5.": 5.0}
    expected |= dict.fromkeys(
        ["NaN", "inf", "1e999", "12,50", "12d", "0x10", "\t5", "5\n", "", ".", None]
    )
    expected["9" * 10_000 + "x"] = None
    assert apply_parser(spark, parse_number, expected) == expected


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    strategies.lists(
        strategies.text("0123456789+-.eE ", max_size=7), min_size=200, max_size=300
    )
)
def test_parse_number_matches_python_float(spark, texts):
    def parse_with_python(text):
        try:
            return float(text) if math.isfinite(float(text)) else None
        except ValueError:
            return None

    assert apply_parser(spark, parse_number, texts) == {
        text: parse_with_python(text) for text in texts
    }


def test_parse_volume_truncates_and_defaults_to_zero(spark):
    expected = {
        "12.7": 12,
        "-12.7": -12,
        "2.3E+03": 2300,
        " 16 ": 16,
        "x": 0,
        None: 0,
        "1e30": 0,
        "1e999": 0,
    }
    expected |= {
        str(2**63 - 1): 2**63 - 1,
        str(2**63): 0,
        str(-(2**63)): -(2**63),
        str(-(2**63) - 1): 0,
    }
    expected |= {f" {2**53 + 1}.9": 2**53 + 1}
    assert apply_parser(spark, parse_volume, expected) == expected


def test_parse_date_accepts_only_valid_iso_dates(spark):
    expected = {"2024-02-29": date(2024, 2, 29)}
    expected |= dict.fromkeys(["2023-02-29", "0000-01-01", "2024", ""])
    expected |= dict.fromkeys(["2024-1-5", "20240105", "2024-01-05 ", "2024-01-05\n"])
    assert apply_parser(spark, parse_date, expected) == expected


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="low, volume"):
        cleaning.clean_bars(
            feed(spark, make_quote_row("A", 0, 1)).drop("volume", "low")
        )


def test_rejected_rows_include_raw_values_and_reason(spark):
    quotes = [
        make_quote_row(" ", 0, 1, date=None),
        make_quote_row("A", 0, 2, date=None),
        make_quote_row("A", 0, "?", date="5/1/24"),
    ]
    quotes.append(make_quote_row("A", 0, 4))
    rejected_df = cleaning.get_rejected_quotes(
        cleaning.coerce_types(
            feed(spark, *quotes, make_quote_row("A", 1, None, volume=None))
        )
    )
    assert collect_sorted_tuples(rejected_df, "seq", "date", "close", "reason") == [
        (1, None, "1", "no_ticker"),
        (2, None, "2", "no_date"),
        (3, "5/1/24", "?", "bad_date"),
    ]


def test_deduplication_keeps_first_row_of_latest_delivery_even_with_null_prices(spark):
    quotes = (
        make_quote_row("A", 0, 10),
        make_quote_row("A", 1, 50),
        make_quote_row("A", 1, None, minutes=1),
        make_quote_row("A", 1, 99, minutes=1),
    )
    assert column(cleaning.clean_bars(feed(spark, *quotes)), "close") == [10, 10]


def test_prices_are_forward_filled_then_backfilled(spark):
    quotes = [
        make_quote_row("A", day_offset, close)
        for day_offset, close in enumerate([None, 10, None, 12, None])
    ]
    assert column(cleaning.clean_bars(feed(spark, *quotes)), "close") == [
        10,
        10,
        10,
        12,
        12,
    ]


def test_drops_ticker_with_no_valid_open_price(spark):
    raw_df = feed(
        spark,
        make_quote_row("A", 0, 1, open=None),
        make_quote_row("A", 1, 1, open="n/a"),
        make_quote_row("B", 0, 1),
    )
    assert column(cleaning.clean_bars(raw_df), "ticker") == ["B"]


def test_cleaning_is_order_independent_and_idempotent(spark, awkward_dir):
    raw_df = spark.read.parquet(f"{awkward_dir}/quote_feed.parquet")
    clean_df = cleaning.clean_bars(raw_df)
    assert_same_rows(
        cleaning.clean_bars(
            raw_df.repartition(5, "close").sortWithinPartitions("volume")
        ),
        clean_df,
    )
    assert_same_rows(cleaning.clean_bars(clean_df), clean_df)


def test_cleans_typed_input_with_mixed_case_and_extra_columns(spark):
    schema = "Date date, Open double, High float, Low int, Close double, Volume double, ticker string, note string"
    rows = [
        (day(0), 1.0, 2.0, 1, math.nan, 7.9, "A", "x"),
        (day(1), math.inf, 2.0, 1, 3.0, math.nan, "A", "y"),
    ]
    assert collect_sorted_tuples(
        cleaning.clean_bars(make_df(spark, rows, schema)), "*"
    ) == [
        ("A", day(0), 1.0, 2.0, 1.0, 3.0, 7),
        ("A", day(1), 1.0, 2.0, 1.0, 3.0, 0),
    ]


def test_cleaning_report_is_all_zeros_for_empty_feed(spark):
    assert (
        tuple(
            cleaning.build_cleaning_report(
                cleaning.preaggregate_quotes(cleaning.coerce_types(feed(spark)))
            ).first()
        )
        == (0,) * 8
    )

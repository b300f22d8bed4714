"""Test indicators and their derived views against hand-computed values and row-by-row reference calculations."""

import statistics

import pytest
from pyspark.sql import functions as F

from marketbars.errors import MissingColumnsError
from marketbars.operators import matrices, quality, signals, summaries
from marketbars.operators.exponential import compute_exponential_indicators
from marketbars.operators.indicators import (
    enrich,
    enrich_latest,
    with_returns,
    with_rsi,
    with_volume_ratio,
)
from marketbars.sources.workspace import session_setting
from tests.building import (
    bar_rows,
    bars,
    column,
    day,
    make_df,
    generate_market_rows,
    collect_sorted_tuples,
)
from tests.comparing import assert_same_rows, assert_same_table

CASES = {
    "mixed": ([10, 11, 10.5, 12], None),
    "falling": ([12, 11, 10], None),
    "flat": ([10.1] * 3, [0, 0, 0]),
    "rally": (range(1, 22), None),
    "wiped_out": ([4, 0, 2, 3], [2, 3, 0, 0]),
}


@pytest.fixture(scope="module")
def worked(spark):
    rows = (
        enrich(bars(spark, *[bar_rows(name, *case) for name, case in CASES.items()]))
        .orderBy("date")
        .collect()
    )
    return lambda ticker, name: [row[name] for row in rows if row.ticker == ticker]


@pytest.mark.parametrize(
    ("ticker", "name", "expected"),
    [
        ("mixed", "sma_20", [10, 10.5, 10.5, 10.875]),
        ("mixed", "rsi_14", [None, None, 66.67, 83.33]),
        ("mixed", "bb_upper", [None, 11.9142, 11.5, 12.5828]),
        ("mixed", "bb_lower", [None, 9.0858, 9.5, 9.1672]),
        ("mixed", "bb_pct", [None, 0.6768, 0.5, 0.8294]),
        ("mixed", "daily_return", [None, 10, -4.5455, 14.2857]),
        ("mixed", "cumulative_return", [None, 10, 4.9999, 19.9999]),
        ("mixed", "rsi_overbought", [False, False, False, True]),
        ("falling", "rsi_14", [None, 0, 0]),
        ("falling", "rsi_oversold", [False, True, True]),
        ("flat", "rsi_14", [None] * 3),
        ("flat", "bb_upper", [None, 10.1, 10.1]),
        ("flat", "bb_pct", [None] * 3),
        ("flat", "volume_ratio", [None] * 3),
        ("rally", "golden_cross", [False] * 20 + [True]),
        ("rally", "rsi_overbought", [False] * 21),
        ("wiped_out", "cumulative_return", [None, -100, None, -100]),
        ("wiped_out", "volume_sma_20", [2, 2, 2, 1]),
        ("wiped_out", "volume_ratio", [1, 1.5, 0, 0]),
    ],
)
def test_indicator_matches_hand_computed_values(worked, ticker, name, expected):
    assert worked(ticker, name) == expected


def test_window_indicators_match_row_by_row_calculation(spark):
    rows = (
        enrich(bars(spark, generate_market_rows(1, 120, seed=1)))
        .orderBy("date")
        .collect()
    )
    for end, row in enumerate(rows[2:], 3):
        closes = [bar.close for bar in rows[:end]]
        changes = [curr - prev for prev, curr in zip(closes, closes[1:])][-14:]
        gain = sum(max(change, 0) for change in changes)
        loss = sum(max(-change, 0) for change in changes)
        assert row.sma_50 == round(statistics.mean(closes[-50:]), 4)
        assert row.bb_lower == round(
            statistics.mean(closes[-20:]) - 2 * statistics.stdev(closes[-20:]), 4
        )
        assert row.rsi_14 == (round(100 * gain / (gain + loss), 2) if loss else None)
        assert row.volume_sma_20 == round(
            statistics.mean(bar.volume for bar in rows[:end][-20:])
        )


def test_indicators_are_independent_of_future_bars_and_other_tickers(spark):
    bars_df = bars(spark, generate_market_rows(4, 120, seed=2))
    subset_filter = (F.col("ticker") == "T001") & (F.col("date") < day(90))
    assert_same_rows(
        enrich(bars_df.filter(subset_filter)), enrich(bars_df).filter(subset_filter)
    )


def test_enrich_latest_matches_full_history_calculation(spark):
    bars_df = bars(spark, generate_market_rows(40, 120, seed=2), bar_rows("LONE", [1]))
    latest_df = enrich_latest(bars_df)
    last_dates_df = bars_df.groupBy("ticker").agg(F.max("date").alias("date"))
    assert_same_rows(
        latest_df,
        enrich(bars_df)
        .join(last_dates_df, ["ticker", "date"])
        .select(*latest_df.columns),
    )


def test_enrich_is_idempotent(spark):
    enriched_df = enrich(bars(spark, generate_market_rows(2, 60, seed=3)))
    assert_same_rows(enrich(enriched_df), enriched_df)


def test_summary_uses_last_non_null_value_but_signals_use_latest_row(spark):
    enriched_df = enrich(bars(spark, bar_rows("A", [10, *range(9, 24)])))
    assert summaries.build_ticker_summary(enriched_df).first().rsi_14 == 92.86
    assert signals.get_latest_signals(enriched_df).first().signals == []


def test_views_include_optional_columns_only_if_present(spark):
    bars_df = bars(spark, bar_rows("A", [1, 2]))
    assert (
        summaries.build_ticker_summary(
            with_volume_ratio(with_returns(bars_df))
        ).columns[-1]
        == "volume_ratio"
    )
    assert "sma_20" not in summaries.indicator_panels(with_rsi(bars_df)).columns
    with pytest.raises(MissingColumnsError, match="rsi_14"):
        summaries.indicator_panels(bars_df)


def test_trailing_window_excludes_bar_exactly_180_days_old(spark):
    bars_df = bars(spark, bar_rows("A", [1, 2]), bar_rows("A", [3], first_day=180))
    assert column(summaries.filter_trailing_days(bars_df), "close") == [2, 3]


def test_change_of_exactly_50_percent_is_not_flagged_as_jump(spark):
    flagged_df = quality.flag_jumps(
        bars(spark, bar_rows("A", [100, 150, 226, 100, 0, 0, 1]))
    )
    assert column(flagged_df, "is_jump") == [
        False,
        False,
        True,
        True,
        True,
        False,
        True,
    ]


def test_returns_pivot_to_one_column_per_ticker(spark):
    bars_df = bars(
        spark,
        bar_rows("A.SA", [10, 11, 22]),
        bar_rows("B.X", [10, None, 5]),
        bar_rows("C", [1, 2, 3, 4]),
    )
    pivoted_df = matrices.pivot_returns(with_returns(bars_df), ["A.SA", "B.X"])
    assert pivoted_df.columns == ["date", "A", "B.X"]
    assert collect_sorted_tuples(pivoted_df, "*") == [
        (day(1), 10.0, None),
        (day(2), 100.0, -50.0),
    ]


def test_correlation_matrix_uses_pairwise_complete_dates(spark):
    rows = [
        (day(0), 1.0, 3.0, 5.0, None),
        (day(1), 2.0, 1.0, 5.0, None),
        (day(2), 9.0, None, 6.0, None),
    ]
    returns_df = make_df(
        spark, rows, "date date, A double, `B.X` double, C double, D double"
    )
    correlations = {
        row.row_label: row[1:]
        for row in matrices.compute_correlation_matrix(returns_df).collect()
    }
    assert correlations.pop("B.X") == (pytest.approx(-1), pytest.approx(1), None, None)
    assert [correlations.pop("A")[2], correlations.pop("C")[0]] == pytest.approx(
        [5 / (38 * 2 / 3) ** 0.5] * 2
    )
    assert not correlations


def test_exponential_indicators_preserve_state_across_arrow_batches(spark):
    bars_df = bars(spark, generate_market_rows(12, 40, seed=4), bar_rows("LONE", [3]))
    single_batch_result = compute_exponential_indicators(bars_df).toArrow()
    for rows_per_batch in (1, 7):
        with session_setting(
            spark, "spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch
        ):
            assert_same_table(
                compute_exponential_indicators(bars_df).toArrow(), single_batch_result
            )

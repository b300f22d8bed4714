"""Test the structure of the physical plans, which determines how the operators scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from marketbars.operators import (
    benchmark,
    cleaning,
    market,
    quality,
    signals,
    summaries,
)
from marketbars.operators.indicators import enrich, with_moving_averages
from marketbars.sources import inputs
from marketbars.sources.inputs import create_watchlist
from marketbars.sources.quote_files import read_quote_files


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def table(spark, sample_dir):
    return lambda name: spark.read.parquet(f"{sample_dir}/{name}.parquet")


def get_plan_operators(plan):
    """Return the operator names in a formatted plan, from the scan upward."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_all_indicators_share_one_shuffle_and_sort(plan_of, table):
    operators = get_plan_operators(plan_of(enrich(table("daily_bars"))))
    non_project_operators = [op for op in operators if op != "Project"]
    assert non_project_operators == [
        "Scan",
        "Exchange",
        "Sort",
        "Window",
        "Window",
        "AdaptiveSparkPlan",
    ]


@pytest.mark.parametrize(
    "view",
    [
        lambda bars_df: summaries.build_ticker_summary(enrich(bars_df)),
        lambda bars_df: summaries.indicator_panels(enrich(bars_df)),
        lambda bars_df: signals.find_rsi_zone_episodes(enrich(bars_df)),
        signals.crossover_trades,
        signals.crossover_window_sweep,
        summaries.risk_summary,
        quality.stale_price_runs,
    ],
)
def test_per_ticker_views_use_single_shuffle(plan_of, table, view):
    assert get_plan_operators(plan_of(view(table("daily_bars")))).count("Exchange") == 1


def test_scan_prunes_unused_columns(plan_of, table):
    plan = plan_of(with_moving_averages(table("daily_bars")).select("sma_20"))
    assert "ReadSchema: struct<ticker:string,date:date,close:double>" in plan


def test_duplicate_bars_are_partially_aggregated_before_shuffle(plan_of, table):
    operators = get_plan_operators(
        plan_of(enrich(cleaning.clean_bars(table("quote_feed"))))
    )
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")
    assert operators.count("Exchange") == 2


def test_top_movers_apply_window_group_limit_before_shuffle(plan_of, table):
    assert "WindowGroupLimit Exchange" in " ".join(
        get_plan_operators(plan_of(market.rank_top_movers(enrich(table("daily_bars")))))
    )


def test_quote_files_are_read_without_shuffle_or_python_udfs(plan_of, table):
    operators = get_plan_operators(plan_of(read_quote_files(table("quote_files"))))
    assert not re.search("Exchange|Python|Arrow|Pandas", " ".join(operators))


def test_benchmark_filter_is_pushed_down_to_scan(plan_of, table):
    assert "EqualTo(ticker,FUND)" in plan_of(
        benchmark.compute_benchmark_beta(table("daily_bars"), "FUND")
    )


def test_cleaning_stats_use_single_window_operator(plan_of, table):
    assert (
        get_plan_operators(
            plan_of(
                cleaning.cleaning_account(
                    cleaning.get_unadjusted_bars(table("quote_feed"))
                )
            )
        ).count("Window")
        == 1
    )


def test_partition_count_scales_with_input_without_extra_shuffle(
    spark, plan_of, sample_dir, monkeypatch
):
    monkeypatch.setattr(inputs, "BARS_PER_TASK", 3_000)
    bars_df = inputs.DataFolder(spark, sample_dir).daily_bars()
    assert (
        bars_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 2 * 3_000
    )
    assert (
        get_plan_operators(plan_of(quality.stale_price_runs(bars_df))).count("Exchange")
        == 1
    )

"""Test that sketch-based estimates stay within their stated error bounds."""

import numpy as np
import pytest

from marketbars.operators.market import QUANTILES
from marketbars.queries.ingest import approx_feed_coverage
from marketbars.queries.reports import approx_return_quantiles
from marketbars.queries.shared_sql import RETURNS, USABLE_QUOTES
from tests.comparing import run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    period_returns_sql = f"""
        SELECT coalesce(month, 'all'), list(daily_return ORDER BY daily_return)
        FROM (SELECT strftime(date, '%Y-%m') AS month, daily_return FROM ({RETURNS})) GROUP BY ROLLUP (month)"""
    exact = dict(zip(*run_sql(data_dir, period_returns_sql).to_pydict().values()))
    estimates = approx_return_quantiles(spark, data_dir).collect()
    assert {row.period: row.n for row in estimates} == {
        period: len(values) for period, values in exact.items()
    }
    for row in estimates:
        for name, probability in QUANTILES.items():
            ranks = 1 + np.flatnonzero(np.array(exact[row.period]) == row[name])
            assert np.abs(ranks - probability * row.n).min() <= 0.001 * row.n + 1


def test_approx_coverage_is_within_five_percent(spark, data_dir):
    coverage_sql = f"""
        WITH quotes AS (SELECT ticker, date, received_at::DATE AS received_day FROM ({USABLE_QUOTES}))
        SELECT received_day, count(*) AS row_count, count(DISTINCT ticker) AS tickers,
               count(DISTINCT (ticker, date)) AS bars,
               (SELECT count(DISTINCT (ticker, date)) FROM quotes
                WHERE received_day <= today.received_day) AS bars_so_far
        FROM quotes today GROUP BY received_day ORDER BY received_day"""
    exact = run_sql(data_dir, coverage_sql).to_pydict()
    estimated = (
        approx_feed_coverage(spark, data_dir)
        .toArrow()
        .sort_by("received_day")
        .to_pydict()
    )
    assert (estimated["received_day"], estimated["row_count"]) == (
        exact["received_day"],
        exact["row_count"],
    )
    for name in ("tickers", "bars", "bars_so_far"):
        assert estimated[name] == pytest.approx(exact[name], rel=0.05, abs=2)

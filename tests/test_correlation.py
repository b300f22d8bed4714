"""Test correlations, the spanning forest, the market factor and similar ticker pairs against NumPy references."""

from itertools import combinations

import numpy as np
import pytest

from marketbars.operators import factor, twins
from marketbars.operators.indicators import daily_returns
from marketbars.sources.inputs import DataFolder
from tests.building import bar_rows, bars, closes_from, day, generate_market_rows


def build_returns_matrix(bars_df):
    """Return a date-by-ticker matrix of daily returns for tickers with at least 50 returns."""
    matrix = (
        daily_returns(bars_df)
        .toArrow()
        .to_pandas()
        .pivot(index="date", columns="ticker", values="daily_return")
    )
    return matrix.loc[:, matrix.count() >= 50]


@pytest.mark.parametrize("block_width", [factor.BLOCK_WIDTH, 3, 500])
def test_market_factor_matches_leading_singular_vector(spark, block_width):
    bars_df = bars(
        spark,
        generate_market_rows(25, 120, seed=9),
        bar_rows("FLAT", [5] * 90),
        bar_rows("SHORT", [1, 3, 2]),
    )
    matrix = build_returns_matrix(bars_df).drop(columns="FLAT")
    z_scores = ((matrix - matrix.mean()) / matrix.std()).fillna(0).to_numpy()
    _, singular_values, (leading_vector, *_) = np.linalg.svd(z_scores)

    result = (
        factor.market_factor(bars_df, block_width)
        .toArrow()
        .sort_by("ticker")
        .to_pydict()
    )
    assert (result["ticker"], result["n_obs"]) == (
        list(matrix.columns),
        list(matrix.count()),
    )
    assert (
        np.linalg.norm(
            result["loading"] - leading_vector * np.sign(leading_vector.sum())
        )
        < 1e-4
    )
    assert result["explained_share"] == pytest.approx(
        [singular_values[0] ** 2 / (z_scores**2).sum()] * 25
    )


def test_finds_similar_and_inverse_pairs_with_exact_cosine_similarity(spark):
    rng = np.random.default_rng(10)
    series = [generate_market_rows(60, 200, seed=10), bar_rows("FLAT", [5] * 90)]
    series += [bar_rows("SHORT", [1, 2]), bar_rows("SHORT2", [1, 2])]
    for group in range(12):
        base_returns = rng.normal(0, 1, 200)
        for member, sign in enumerate([1, 1, -1] * (10 if group == 0 else 1)):
            returns = sign * base_returns + rng.normal(0, 0.03 * group, 200)
            series.append(bar_rows(f"F{group}_{member}", closes_from(returns)))
    bars_df = bars(spark, *series)

    vectors = build_returns_matrix(bars_df).drop(columns="FLAT").fillna(0)
    vectors /= np.linalg.norm(vectors, axis=0)
    cosine = vectors.T @ vectors
    expected = {
        pair: cosine.loc[pair]
        for pair in combinations(vectors, 2)
        if abs(cosine.loc[pair]) >= 0.9
    }
    actual = twins.twin_tickers(bars_df).collect()
    assert 0.98 * len(expected) <= len(actual) == len({row[:2] for row in actual})
    assert [row.similarity for row in actual] == pytest.approx(
        [expected[row[:2]] for row in actual], abs=1e-12
    )


@pytest.mark.parametrize("view", [factor.market_factor, twins.twin_tickers])
def test_result_is_empty_without_returns(spark, view):
    assert view(bars(spark, bar_rows("A", [1]))).collect() == []

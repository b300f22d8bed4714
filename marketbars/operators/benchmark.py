"""Beta and correlation of each ticker's returns against a benchmark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.numeric import pearson_correlation
from marketbars.functions.series import TICKER
from marketbars.operators.indicators import daily_return, daily_returns
from marketbars.operators.keyed import join_by_date

ROLLING_WINDOW = 50


def align_returns(bars: DataFrame, benchmark: str) -> DataFrame:
    """Return ``ticker, date, daily_return, benchmark_return`` for every bar; either return may be null."""
    ticker_returns = bars.select(
        "ticker", "date", daily_return(TICKER.previous("close")).alias("daily_return")
    )
    benchmark_returns = daily_returns(bars.filter(F.col("ticker") == benchmark))
    return join_by_date(
        ticker_returns,
        benchmark_returns.select(
            "date", F.col("daily_return").alias("benchmark_return")
        ),
        "left",
    ).select(*ticker_returns.columns, "benchmark_return")


def compute_benchmark_beta(bars: DataFrame, benchmark: str) -> DataFrame:
    """Fit a least-squares regression of each ticker's returns on the benchmark's over their common dates."""
    return_columns = "daily_return", "benchmark_return"
    centred_sums = [
        agg_func(*return_columns) for agg_func in (F.regr_sxy, F.regr_sxx, F.regr_syy)
    ]
    return (
        align_returns(bars, benchmark)
        .groupBy("ticker")
        .agg(
            F.regr_count(*return_columns).alias("n_obs"),
            F.when(
                _has_variance(*reversed(return_columns)), F.regr_slope(*return_columns)
            ).alias("beta"),
            F.when(
                _has_variance(*reversed(return_columns)),
                F.regr_intercept(*return_columns),
            ).alias("alpha"),
            F.when(
                _has_variance(*return_columns)
                & _has_variance(*reversed(return_columns)),
                pearson_correlation(*centred_sums),
            ).alias("corr"),
        )
    )


def rolling_benchmark_correlation(
    bars: DataFrame, benchmark: str, window: int = ROLLING_WINDOW
) -> DataFrame:
    """Compute each non-benchmark ticker's correlation with the benchmark over their last ``window`` common dates."""
    paired_returns = (
        align_returns(bars, benchmark).filter(F.col("ticker") != benchmark).dropna()
    )
    moments = (
        F.covar_pop("daily_return", "benchmark_return"),
        F.var_pop("daily_return"),
        F.var_pop("benchmark_return"),
    )
    return paired_returns.withColumns(
        {
            "n_obs": F.least(TICKER.bar_number(), F.lit(window)),
            "corr": pearson_correlation(
                *[moment.over(TICKER.last(window)) for moment in moments]
            ),
        }
    )


def _has_variance(column: str, paired_column: str) -> Column:
    """Return an aggregate that is true if ``column`` varies over the rows where ``paired_column`` is not null.

    Comparing min and max is exact, whereas a computed variance may be slightly above zero from rounding.
    """
    paired_value = F.when(F.isnotnull(paired_column), F.col(column))
    return F.min(paired_value) < F.max(paired_value)

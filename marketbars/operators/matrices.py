"""Wide tables for a small set of tickers, one column each: pivoted returns and correlation matrices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.reshape import quoted_col, explode_rows
from marketbars.settings import EXCHANGE_SUFFIX


def pivot_returns(
    returns: DataFrame, tickers: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Pivot ``daily_return`` to one column per ticker label, with a row per group and date that has a return."""
    filtered_df = returns.filter(
        F.col("ticker").isin(list(tickers)) & F.isnotnull("daily_return")
    )
    pivot_aggs = [
        F.avg(F.when(F.col("ticker") == ticker, F.col("daily_return")))
        for ticker in tickers
    ]
    labels = [ticker.replace(EXCHANGE_SUFFIX, "") for ticker in tickers]
    return (
        filtered_df.groupBy(*group_cols, "date")
        .agg(*pivot_aggs)
        .toDF(*group_cols, "date", *labels)
    )


def compute_correlation_matrix(
    pivoted_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute pairwise correlations from ``pivot_returns`` output, one row per group and ``row_label`` with returns.

    Each return is paired with the other returns in its row, so no self-join is needed. Each correlation
    uses the dates that both tickers share, and is null if either series is constant over those dates.
    """
    labels = pivoted_df.columns[len(group_cols) + 1 :]
    unpivot_expr = explode_rows(
        *[
            {"row_label": F.lit(label), "row_return": quoted_col(label)}
            for label in labels
        ]
    )
    exploded_df = pivoted_df.select("*", unpivot_expr).filter(F.isnotnull("row_return"))
    corr_aggs = [
        _safe_corr(F.col("row_return"), quoted_col(label)).alias(label)
        for label in labels
    ]
    return exploded_df.groupBy(*group_cols, "row_label").agg(*corr_aggs)


def _safe_corr(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation, or null for a constant series, on which Spark's ``corr`` fails in ANSI mode."""
    paired_x = F.when(y.isNotNull(), x)
    both_vary = (F.min(paired_x) < F.max(paired_x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary,
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(paired_x) * F.stddev_pop(y)),
    )

"""Compute the market factor: the leading singular vector of the standardized date-by-ticker returns.

The number of tickers is unbounded but the number of dates is not, so the problem is solved in the
date dimension. Each task multiplies its tickers' series by a basis over the dates, and the partial
products are summed with ``treeReduce``. Only matrices sized by the date count leave the executors.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.matrices import dense_pieces
from marketbars.functions.series import TICKER
from marketbars.operators.indicators import daily_returns
from marketbars.settings import MIN_OBSERVATIONS
from marketbars.sources.workspace import stage

BLOCK_WIDTH = 64

_MAX_ANGLE = 1e-5
_PRODUCTS_PER_SUM = 16


def market_factor(bars: DataFrame, block_width: int = BLOCK_WIDTH) -> DataFrame:
    """Compute each ticker's factor ``loading`` and the share of total variance that the factor explains.

    Tickers with too few returns or constant returns are excluded. The loading vector has unit norm
    and a non-negative sum.
    """
    series_df = stage(_standardize_returns(daily_returns(bars)), "standardized-returns")
    exploded_df = series_df.select(F.inline(F.arrays_zip("days", "scores")))
    totals_df = exploded_df.groupBy("days").agg(
        F.sum("scores").alias("total"), F.sum(F.pow("scores", 2)).alias("squares")
    )
    daily_totals = totals_df.toArrow().sort_by("days")
    if not daily_totals.num_rows:
        return series_df.select(
            "ticker",
            "n_obs",
            F.lit(0.0).alias("loading"),
            F.lit(0.0).alias("explained_share"),
        )
    days, score_sums, squared_sums = (
        column.to_numpy() for column in daily_totals.columns
    )
    eigenvalue, eigenvector = _compute_leading_eigenpair(series_df, days, block_width)
    weights = (
        eigenvector / np.sqrt(eigenvalue) * (-1 if score_sums @ eigenvector < 0 else 1)
    )

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            loadings = [
                scores @ weights[day_idx]
                for day_idx, scores in dense_pieces(
                    batch["days"], batch["scores"], days
                )
            ]
            yield batch.select(["ticker", "n_obs"]).append_column(
                "loading", pa.array(np.concatenate(loadings))
            )

    loadings_df = series_df.mapInArrow(
        compute_loadings, "ticker string, n_obs bigint, loading double"
    )
    return loadings_df.withColumn(
        "explained_share", F.lit(float(eigenvalue / squared_sums.sum()))
    )


def _standardize_returns(returns: DataFrame) -> DataFrame:
    """Collect each eligible ticker's z-scores into ``days`` and ``scores`` arrays, at most one entry per date."""
    count, min_return, max_return, mean, stddev = (
        agg_func("daily_return").over(TICKER.whole)
        for agg_func in (F.count, F.min, F.max, F.avg, F.stddev_samp)
    )
    z_score = F.when(
        (count >= MIN_OBSERVATIONS) & (min_return < max_return),
        F.try_divide(F.col("daily_return") - mean, stddev),
    )
    return (
        returns.withColumn("score", z_score)
        .filter(F.isnotnull("score"))
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n_obs"),
            F.collect_list(F.unix_date("date")).alias("days"),
            F.collect_list("score").alias("scores"),
        )
    )


def _compute_leading_eigenpair(
    series_df: DataFrame, days: np.ndarray, block_width: int
) -> tuple[float, np.ndarray]:
    """Compute the leading eigenvalue and eigenvector of the date-by-date Gram matrix using block Lanczos.

    Each iteration adds a block to the basis, so the loop terminates at the latest when the basis spans all
    dates. It typically converges in a few iterations.
    """
    basis = np.linalg.qr(
        np.random.default_rng(0).standard_normal((len(days), block_width))
    ).Q
    product = _multiply_by_gram_matrix(series_df, days, basis)
    while True:
        eigvals, eigvecs = np.linalg.eigh(basis.T @ product)
        leading_vector = basis @ eigvecs[:, -1]
        residual = np.linalg.norm(
            product @ eigvecs[:, -1] - eigvals[-1] * leading_vector
        )
        if basis.shape[1] == len(days) or residual <= max(
            _MAX_ANGLE * (eigvals[-1] - eigvals[-2]), 1e-12 * eigvals[-1]
        ):
            return eigvals[-1], leading_vector
        block = np.linalg.qr(np.hstack([basis, product[:, -block_width:]])).Q[
            :, basis.shape[1] :
        ]
        basis = np.hstack([basis, block])
        product = np.hstack([product, _multiply_by_gram_matrix(series_df, days, block)])


def _multiply_by_gram_matrix(
    series_df: DataFrame, days: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros(basis.shape)
        for batch in batches:
            for day_idx, scores in dense_pieces(batch["days"], batch["scores"], days):
                product[day_idx] += scores.T @ (scores @ basis[day_idx])
        yield pa.record_batch({"image": [product.tobytes()]})

    products_rdd = (
        series_df.select("days", "scores")
        .mapInArrow(multiply_partition, "image binary")
        .rdd
    )
    depth = 1 + int(math.log(products_rdd.getNumPartitions(), _PRODUCTS_PER_SUM))
    return (
        products_rdd.map(lambda row: np.frombuffer(row.image))
        .treeReduce(operator.add, depth)
        .reshape(basis.shape)
    )

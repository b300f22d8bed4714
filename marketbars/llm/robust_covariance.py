"""Distributed minimum covariance determinant (MCD) estimation for many groups at once, without subsampling.

The estimate is the mean and covariance of the most concentrated fraction of a group. It is found with the
concentration steps (C-steps) of Rousseeuw and Van Driessen (1999): select the nearest points under the
current estimate, refit on them, and repeat while the determinant decreases.

No task needs a whole group in memory. Each step aggregates moments by distance bin, block by block, and
selects the nearest fraction from that histogram. Every covariance is regularized by adding the identity,
so constant features are safe; scale each feature to units of its smallest meaningful standard deviation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.words import run_offsets
from marketbars.sources.workspace import stage

BLOCK_POINTS = 2_048

_BINS_PER_LOG_UNIT = 32
_CONVERGENCE_TOLERANCE = 0.01
_ESTIMATE_SCHEMA = (
    "group string, start int, size bigint, centre array<double>, whitening array<double>,"
    " log_determinant double, settled boolean"
)


def fit_robust_covariance(
    points: DataFrame, dimensions: int, support: float, min_size: int
) -> DataFrame:
    """Return ``group, size, centre, whitening`` for each group with at least ``min_size`` distinct points.

    Each row of ``points`` has a ``vector`` and the names of all ``groups`` it belongs to. Points are
    deduplicated so that copies cannot bias an estimate. ``support`` is the fraction of points used in the fit.
    """
    sorted_df = (
        points.distinct()
        .repartitionByRange("groups", F.xxhash64("vector"))
        .sortWithinPartitions("groups")
    )
    packed_df = stage(
        sorted_df.mapInArrow(_pack_blocks, "groups array<string>, block array<double>"),
        "points",
    )
    blocks = packed_df.select(F.explode("groups").alias("group"), "block")
    placeholder_cols = {
        "start": F.lit(0),
        "log_determinant": F.lit(math.inf),
        "centre": F.array_repeat(F.lit(0.0), dimensions),
        "whitening": F.array_repeat(F.lit(0.0), dimensions**2),
    }
    active_df = _update_estimates(
        blocks.withColumns(placeholder_cols),
        dimensions,
        partial(_initial_estimates, min_size=min_size),
    )
    converged_dfs = [active_df.limit(0)]
    c_step = partial(
        _concentration_step,
        support=support,
        inflation=_consistency_factor(dimensions, support),
    )
    while not active_df.isEmpty():
        estimates = _update_estimates(
            blocks.join(active_df, "group"), dimensions, c_step
        )
        converged_dfs.append(estimates.filter("settled"))
        active_df = estimates.filter("NOT settled")
    best_fit = F.min_by(
        F.struct("size", "centre", "whitening"),
        F.struct(F.round("log_determinant", 6), "start"),
    )
    return (
        reduce(DataFrame.union, converged_dfs)
        .groupBy("group")
        .agg(best_fit.alias("best"))
        .select("group", "best.*")
    )


def squared_mahalanobis_distance(
    vector: Column, centre: Column, whitening: Column, dimensions: int
) -> Column:
    """Return the squared Mahalanobis distance.

    ``whitening`` is the lower triangular inverse Cholesky factor, flattened in row-major order.
    """
    centred = [vector[column] - centre[column] for column in range(dimensions)]
    whitened = [
        sum(
            whitening[row * dimensions + column] * centred[column]
            for column in range(row + 1)
        )
        for row in range(dimensions)
    ]
    return sum(coordinate**2 for coordinate in whitened)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile: the squared distance enclosing ``probability`` of a normal distribution."""
    low, high = 0.0, 10.0 * dof + 200
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the power series of the incomplete gamma function."""
    powers = (dof / 2 + term for term in range(int(value) + 100))
    return math.fsum(
        math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
        for power in powers
    )


def _consistency_factor(dimensions: int, support: float) -> float:
    """Return the ratio of a normal distribution's covariance to that of its central ``support`` fraction."""
    return support / _chi_square_cdf(
        chi_square_quantile(support, dimensions), dimensions + 2
    )


def _update_estimates(
    blocks_with_estimates: DataFrame, dimensions: int, estimator: partial
) -> DataFrame:
    """Merge the histograms for each group and initialization, and compute new estimates from them."""
    moment_cols = [
        f"moment_{i}" for i in range((dimensions + 1) * (dimensions + 2) // 2)
    ]
    keys = ["group", "start", "log_determinant"]
    schema = "group string, start int, log_determinant double, bin int, " + ", ".join(
        f"{m} double" for m in moment_cols
    )
    binned_df = blocks_with_estimates.mapInArrow(
        partial(_compute_bin_moments, names=[*keys, "bin", *moment_cols]), schema
    )
    merged_df = binned_df.groupBy(*keys, "bin").agg(
        F.array(*map(F.sum, moment_cols)).alias("moments")
    )
    sorted_moments = F.flatten(
        F.sort_array(F.collect_list(F.struct("bin", "moments")))["moments"]
    )
    histograms = merged_df.groupBy(*keys).agg(sorted_moments.alias("histogram"))

    def estimate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(
                batch.select(keys).to_pylist(), batch["histogram"].to_numpy(False)
            )
            rows = [
                row
                for last, bins in pairs
                for row in estimator(
                    last, bins.reshape(-1, len(moment_cols)), dimensions
                )
            ]
            if rows:
                output_batch = pa.RecordBatch.from_pylist(rows)
                yield output_batch.set_column(
                    1, "start", output_batch["start"].cast(pa.int32())
                )

    return stage(histograms.mapInArrow(estimate_batches, _ESTIMATE_SCHEMA), "estimates")


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        points = zip(batch["groups"].to_pylist(), batch["vector"].to_numpy(False))
        rows = []
        for groups, members in groupby(points, key=lambda point: point[0]):
            while block := [vector for _, vector in islice(members, BLOCK_POINTS)]:
                rows.append({"groups": groups, "block": np.concatenate(block)})
        yield pa.RecordBatch.from_pylist(rows)


def _compute_bin_moments(
    batches: Iterator[pa.RecordBatch], names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of the summed outer products of ``(1, point)`` per block and distance bin."""
    for batch in filter(len, batches):
        bins, sums = [], []
        arrays = [
            batch[name].to_numpy(False) for name in ("block", "centre", "whitening")
        ]
        for block, centre, whitening in zip(*arrays):
            points = block.reshape(-1, len(centre))
            distances = np.square(
                (points - centre) @ whitening.reshape(len(centre), -1).T
            ).sum(axis=1)
            order = np.argsort(distances)
            point_bins = (np.log1p(distances[order]) * _BINS_PER_LOG_UNIT).astype(
                np.int32
            )
            augmented = np.column_stack([np.ones(len(points)), points[order]])
            rows, columns = np.triu_indices(len(centre) + 1)
            bin_starts = run_offsets(point_bins)[:-1]
            bins.append(point_bins[bin_starts])
            sums.append(
                np.add.reduceat(augmented[:, rows] * augmented[:, columns], bin_starts)
            )
        keys = batch.select(names[:3]).take(
            np.repeat(np.arange(len(batch)), list(map(len, bins)))
        )
        yield pa.record_batch(
            [*keys.columns, np.concatenate(bins), *np.concatenate(sums).T], names
        )


def _initial_estimates(
    last: dict, histogram: np.ndarray, dimensions: int, min_size: int
) -> Iterator[dict]:
    """Yield two initial estimates at the sample mean: one with the sample covariance and one spherical.

    The spherical covariance cannot be skewed by a tight cluster of distant outliers.
    """
    size = round(histogram[:, 0].sum())
    if size >= min_size:
        centre, covariance = _mean_and_covariance(histogram.sum(axis=0), dimensions)
        for start_id, initial_cov in enumerate([covariance, np.zeros_like(covariance)]):
            yield _build_estimate(
                last["group"], start_id, size, centre, initial_cov
            ) | {"log_determinant": math.inf, "settled": False}


def _concentration_step(
    last: dict, histogram: np.ndarray, dimensions: int, support: float, inflation: float
) -> list[dict]:
    """Refit on the nearest bins, weighting the boundary bin so that exactly the ``support`` fraction is used."""
    counts = histogram[:, 0]
    weights = np.clip(
        (support * counts.sum() - (np.cumsum(counts) - counts)) / counts, 0, 1
    )
    centre, covariance = _mean_and_covariance(weights @ histogram, dimensions)
    estimate = _build_estimate(
        last["group"],
        last["start"],
        round(counts.sum()),
        centre,
        inflation * covariance,
    )
    return [
        estimate
        | {
            "settled": estimate["log_determinant"]
            > last["log_determinant"] - _CONVERGENCE_TOLERANCE
        }
    ]


def _mean_and_covariance(
    moments: np.ndarray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    moment_matrix = np.zeros((dimensions + 1, dimensions + 1))
    rows, columns = np.triu_indices(dimensions + 1)
    moment_matrix[rows, columns] = moment_matrix[columns, rows] = moments / moments[0]
    mean = moment_matrix[0, 1:]
    return mean, moment_matrix[1:, 1:] - np.outer(mean, mean)


def _build_estimate(
    group: str, start_id: int, size: int, centre: np.ndarray, covariance: np.ndarray
) -> dict:
    cholesky_factor = np.linalg.cholesky(covariance + np.eye(len(centre)))
    return {
        "group": group,
        "start": start_id,
        "size": size,
        "centre": centre,
        "whitening": np.linalg.inv(cholesky_factor).ravel(),
        "log_determinant": 2 * float(np.log(np.diag(cholesky_factor)).sum()),
    }

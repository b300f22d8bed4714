"""Exact medians for groups that are too large for a single task.

Spark's ``median`` collects all distinct values of a group in one task. Here, each pass instead builds
a histogram and narrows the search to the bin containing the median, until that bin has a single value.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.sources.workspace import stage

BINS_PER_PASS = 65_536


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, num_bins: int = BINS_PER_PASS
) -> DataFrame:
    """Return ``keys`` and the exact ``median`` of each group's non-null values, omitting all-null groups.

    ``df`` is scanned once per pass, typically two or three times, so it should be cheap to read.
    """
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    values_df = df.select(*keys, F.col(value_col).alias("value")).filter(
        value.isNotNull()
    )
    # The first pass uses logarithmic bins, so the value range need not be known in advance.
    histogram_df = _build_histogram(
        values_df, keys, F.signum(value) * F.rint(F.log1p(F.abs(value)) * 16)
    )
    histogram_df = histogram_df.withColumn(
        "middle", (F.sum("size").over(Window.partitionBy(*keys)) + 1) / 2
    )
    refined_bin = F.when(F.col("size") <= num_bins, value).otherwise(
        F.rint((value - low) / (high - low) * num_bins)
    )
    pass_results = []
    while True:
        pass_results.append(stage(_find_median_bins(histogram_df, keys), "median-bins"))
        unresolved_df = pass_results[-1].filter(F.isnull("median"))
        candidates_df = values_df.join(unresolved_df, list(keys)).filter(
            value.between(low, high)
        )
        histogram_df = _build_histogram(candidates_df, [*keys, "middle"], refined_bin)
        if unresolved_df.filter(F.col("size") > num_bins).isEmpty():
            combined_df = reduce(
                DataFrame.unionByName,
                pass_results,
                _find_median_bins(histogram_df, keys),
            )
            return combined_df.filter(F.isnotnull("median")).select(*keys, "median")


def _build_histogram(
    values_df: DataFrame, keys: Sequence[str], bin_expr: Column
) -> DataFrame:
    return values_df.groupBy(*keys, bin_expr.alias("bin")).agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _find_median_bins(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find each group's value range that contains rank ``middle``, and the relative rank within that range.

    The median is resolved if the range has a single value, or if the two middle values fall in adjacent
    bins, in which case they are the maximum of the first bin and the minimum of the second.
    """
    cumulative_count = F.sum("size").over(Window.partitionBy(*keys).orderBy("low"))
    cumulative_df = histogram_df.withColumn("through", cumulative_count).withColumn(
        "before", F.col("through") - F.col("size")
    )
    median_bins_df = cumulative_df.filter(
        (F.col("through") >= F.floor("middle")) & (F.col("before") < F.ceil("middle"))
    )
    return median_bins_df.groupBy(*keys).agg(
        F.when(F.min("high") <= F.max("low"), (F.min("high") + F.max("low")) / 2).alias(
            "median"
        ),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.sum("size").alias("size"),
        F.max(F.col("middle") - F.col("before")).alias("middle"),
    )

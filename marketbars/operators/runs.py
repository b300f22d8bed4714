"""Detect runs of consecutive bars with the same value (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.series import TICKER


def summarize_runs(bars: DataFrame, value: Column, *aggregates: Column) -> DataFrame:
    """Return one row per maximal run of a ticker's consecutive bars with the same non-null ``value``.

    Missing days do not break a run. ``ongoing`` is true if the run includes the ticker's latest
    bar. The window functions and the aggregation share one shuffle by ticker.
    """
    flagged = bars.withColumns(
        {
            "_starts": ~value.eqNullSafe(TICKER.previous(value)),
            "_is_latest": TICKER.following("date").isNull(),
        }
    )
    start_date = F.max(F.when(F.col("_starts"), F.col("date"))).over(TICKER.so_far)
    return (
        flagged.withColumn("start_date", start_date)
        .filter(value.isNotNull())
        .groupBy("ticker", "start_date")
        .agg(
            F.max("date").alias("end_date"),
            F.count("*").alias("bars"),
            *aggregates,
            F.bool_or("_is_latest").alias("ongoing"),
        )
    )

"""Reconcile provider requests with the delivered data and report feed coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.series import MARKET
from marketbars.functions.times import seconds_between, utc_day

# 2**14 HyperLogLog registers give a 0.8% standard error with sketches of at most 16 KB.
_SKETCH_PRECISION = 14


def compute_ticker_counts(quotes: DataFrame) -> DataFrame:
    """Summarise usable quotes per ticker: row count, distinct days and deliveries, date range and freshness."""
    return quotes.groupBy("ticker").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("date").alias("bars"),
        F.count_distinct("delivery_id").alias("deliveries"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max("received_at").alias("last_received_at"),
    )


def explode_requested_tickers(deliveries: DataFrame) -> DataFrame:
    """Return ``delivery_id, ticker, requested_at`` for each distinct non-null ticker in each request."""
    ticker = F.explode(F.array_distinct("tickers")).alias("ticker")
    return deliveries.select("delivery_id", ticker, "requested_at").filter(
        F.isnotnull("ticker")
    )


def audit_deliveries(deliveries: DataFrame, typed_quotes: DataFrame) -> DataFrame:
    """Reconcile each request with its response rows, as returned by ``coerce_types``.

    Requests and responses are unioned and aggregated rather than joined, so partial aggregation reduces a large
    delivery to one row per ticker before the shuffle. ``skipped`` is bounded by the request's ticker list.
    """
    requests = explode_requested_tickers(deliveries).select(
        "delivery_id", "ticker", F.lit(True).alias("asked")
    )
    responses = typed_quotes.select("delivery_id", "ticker", "status", "received_at")
    per_ticker = (
        responses.unionByName(requests, allowMissingColumns=True)
        .groupBy("delivery_id", "ticker")
        .agg(
            F.bool_or("asked").alias("asked"),
            F.count("status").alias("row_count"),
            F.count_if(F.col("status") == "ok").alias("usable_rows"),
            F.max("received_at").alias("received_at"),
        )
    )
    skipped_ticker = F.when(
        F.col("asked") & (F.col("usable_rows") == 0), F.col("ticker")
    )
    per_delivery = per_ticker.groupBy("delivery_id").agg(
        F.count("asked").alias("requested"),
        F.sort_array(F.collect_list(skipped_ticker)).alias("skipped"),
        F.sum("row_count").alias("row_count"),
        F.sum("usable_rows").alias("usable_rows"),
        F.max("received_at").alias("received_at"),
    )
    delivery_log = deliveries.select(
        "delivery_id", "requested_at", F.isnotnull("error_text").alias("failed")
    )
    audited = per_delivery.join(delivery_log, "delivery_id", "full").fillna(
        0, ["requested", "row_count", "usable_rows"]
    )
    is_logged = F.isnotnull("failed")
    status = (
        F.when(~is_logged, "unlogged")
        .when(F.col("failed"), "failed")
        .when(F.col("usable_rows") == 0, "no_data")
        .when(F.size("skipped") > 0, "partial")
        .otherwise("complete")
    )
    return audited.select(
        "delivery_id",
        status.alias("status"),
        F.when(is_logged, F.col("requested")).alias("requested"),
        F.when(is_logged, F.coalesce("skipped", F.array())).alias("skipped"),
        "row_count",
        "usable_rows",
        seconds_between("requested_at", "received_at").alias("delay_sec"),
    )


def approx_feed_coverage(quotes: DataFrame) -> DataFrame:
    """Estimate distinct tickers and bars per UTC arrival day, and cumulative distinct bars up to that day.

    The cumulative count merges the daily HyperLogLog sketches, so the quotes are scanned only once.
    """
    daily_sketches = quotes.groupBy(utc_day("received_at").alias("received_day")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("ticker"), _SKETCH_PRECISION).alias("tickers"),
        F.hll_sketch_agg(F.xxhash64("ticker", "date"), _SKETCH_PRECISION).alias("bars"),
    )
    return daily_sketches.withColumn("date", F.col("received_day")).select(
        "received_day",
        "row_count",
        F.hll_sketch_estimate("tickers").alias("tickers"),
        F.hll_sketch_estimate("bars").alias("bars"),
        F.hll_sketch_estimate(F.hll_union_agg("bars").over(MARKET.so_far)).alias(
            "bars_so_far"
        ),
    )

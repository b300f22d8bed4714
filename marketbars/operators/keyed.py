"""Aggregations and joins that tolerate key skew."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_SHARD = 1_000
MAX_SHARDS = 1_000
MAX_LISTED_TICKERS = 50
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_BROADCAST_BYTES_PER_ROW = 48


def dedupe_by_key(
    df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[Column],
    count_as: str | None = None,
) -> DataFrame:
    """Keep the row with the highest ``precedence`` for each key, never mixing values from different rows.

    Implemented as an aggregation, so each task reduces its duplicates map-side before the shuffle.
    The non-key columns break ties, which keeps the result deterministic across task retries.
    """
    value_cols = [name for name in df.columns if name not in keys]
    rank_cols = [rank.alias(f"_rank_{i}") for i, rank in enumerate(precedence)]
    count_aggs = [F.count("*").alias(count_as)] if count_as else []
    deduped_df = df.groupBy(*keys).agg(
        F.max(F.struct(*rank_cols, *value_cols)).alias("_best"), *count_aggs
    )
    return deduped_df.withColumns(
        {name: F.col("_best")[name] for name in value_cols}
    ).select(*df.columns, *filter(None, [count_as]))


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked in ``place``. Spark limits each partition before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Run an inner, left or semi join, salting the hot keys of ``skewed_df`` to spread them across tasks.

    Rows with a hot key are assigned to shards by a hash of ``salt_cols``, and the matching rows of
    ``other_df`` are replicated to every shard. At most ``MAX_SHARDS`` keys are salted; each key beyond
    that limit holds at most ``1 / MAX_SHARDS`` of the rows and is joined without salting.
    """
    key_counts_df = (
        skewed_df.filter(F.isnotnull(key)).groupBy(key).agg(F.count("*").alias("size"))
    )
    hot_keys = (
        key_counts_df.filter(F.col("size") > rows_per_shard)
        .orderBy(F.desc("size"))
        .limit(MAX_SHARDS)
        .collect()
    )
    if not hot_keys:
        return skewed_df.join(other_df, key, how)
    shards_per_hot_key = min(
        MAX_SHARDS, math.ceil(hot_keys[0]["size"] / rows_per_shard)
    )
    num_shards = F.when(
        F.col(key).isin([row[key] for row in hot_keys]), shards_per_hot_key
    ).otherwise(1)
    salted_df = skewed_df.withColumn("_shard", F.pmod(F.hash(*salt_cols), num_shards))
    replicated_df = other_df.withColumn(
        "_shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    # Repartition explicitly; if Spark broadcast the salted side, the replicated rows would stay in one task.
    return salted_df.join(
        replicated_df.repartition(key, "_shard"), [key, "_shard"], how
    ).drop("_shard")


def filter_by_tickers(wanted: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that filters rows to the tickers in ``wanted``, choosing a strategy by measured size.

    A small set becomes an ``isin`` predicate pushed down to the Parquet scan, a medium set uses a
    broadcast semi join, and a larger set uses a salted semi join.
    """
    tickers = wanted.select("ticker").filter(F.isnotnull("ticker")).distinct()
    count, text_bytes = tickers.agg(
        F.count("*"), F.coalesce(F.sum(F.octet_length("ticker")), F.lit(0))
    ).first()
    if text_bytes + count * _BROADCAST_BYTES_PER_ROW > MAX_BROADCAST_BYTES:
        return lambda df: salted_join(
            df, tickers, "ticker", df.columns, "left_semi"
        ).select(*df.columns)
    if count > MAX_LISTED_TICKERS:
        return lambda df: df.join(F.broadcast(tickers), "ticker", "left_semi").select(
            *df.columns
        )
    predicate = F.col("ticker").isin([row.ticker for row in tickers.collect()])
    return lambda df: df.filter(predicate)


def join_by_date(
    df: DataFrame, per_date_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a table with one row per date. Its size is bounded by the number of dates, so it is broadcast."""
    return df.join(F.broadcast(per_date_df), "date", how)


def get_watchlist_members(watchlists: DataFrame) -> DataFrame:
    """Return the distinct ``list_id, ticker`` pairs in the watchlists, excluding null tickers."""
    return (
        watchlists.select("list_id", "ticker").filter(F.isnotnull("ticker")).distinct()
    )


def join_watchlists(
    watchlists: DataFrame, per_ticker_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join watchlist members to per-ticker rows. The join is salted because a benchmark may be on every list."""
    return salted_join(
        get_watchlist_members(watchlists), per_ticker_df, "ticker", ["list_id"], how
    )

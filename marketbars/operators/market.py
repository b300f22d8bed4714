"""Market-wide aggregations: breadth, top movers and return quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.reshape import explode_rows
from marketbars.functions.series import MARKET
from marketbars.operators.indicators import daily_returns, is_heavy_volume
from marketbars.operators.keyed import join_by_date, top_n_per_key
from marketbars.operators.medians import compute_exact_medians
from marketbars.settings import DEFAULTS, IndicatorSettings
from marketbars.sources.workspace import stage

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# The rank error of an approximate quantile is at most the row count divided by this value.
_QUANTILE_ACCURACY = 5_000


def compute_market_breadth(
    enriched_bars: DataFrame, settings: IndicatorSettings = DEFAULTS
) -> DataFrame:
    """Compute per-date advancer, decliner and signal counts, the median return and the advance/decline line."""
    daily_return = F.col("daily_return")
    flags = {
        "advancers": daily_return > 0,
        "decliners": daily_return < 0,
        "unchanged": daily_return == 0,
        "in_uptrend": F.col(settings.short_sma) > F.col(settings.long_sma),
        "abnormal_volume": is_heavy_volume(),
        "golden_crosses": F.col("golden_cross"),
        "death_crosses": F.col("death_cross"),
        "oversold": F.col("rsi_oversold"),
        "overbought": F.col("rsi_overbought"),
    }
    flags_df = stage(
        enriched_bars.withColumns(flags).select("date", "daily_return", *flags),
        "breadth",
    )
    counts_df = flags_df.groupBy("date").agg(
        F.count("*").alias("tickers"), *[F.count_if(name).alias(name) for name in flags]
    )
    medians_df = compute_exact_medians(
        flags_df, ["date"], "daily_return"
    ).withColumnRenamed("median", "median_return")
    advance_decline_line = F.sum(F.col("advancers") - F.col("decliners")).over(
        MARKET.so_far
    )
    return join_by_date(counts_df, medians_df, "left").withColumn(
        "advance_decline_line", advance_decline_line
    )


def rank_top_movers(enriched_bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the top gainers, losers and volume surges for each date. Ties are broken by ascending ticker."""
    daily_return = F.col("daily_return")
    entries = explode_rows(
        {
            "board": F.when(daily_return > 0, "gainers").when(
                daily_return < 0, "losers"
            ),
            "score": daily_return,
        },
        {"board": F.when(is_heavy_volume(), "volume"), "score": F.col("volume_ratio")},
    )
    candidates_df = enriched_bars.select("date", "ticker", "close", entries).filter(
        F.isnotnull("board")
    )
    ranked_df = top_n_per_key(
        candidates_df,
        ["date", "board"],
        [F.abs("score").desc(), F.col("ticker")],
        top_n,
    )
    return ranked_df.select("date", "board", "place", "ticker", "score", "close")


def approx_return_quantiles(bars: DataFrame) -> DataFrame:
    """Compute approximate ``QUANTILES`` of daily returns per month and overall (period ``all``)."""
    returns = daily_returns(bars).withColumn("month", F.trunc("date", "month"))
    estimates = F.percentile_approx(
        "daily_return", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    rollup_df = returns.rollup("month").agg(
        F.count("*").alias("n"), estimates.alias("estimates")
    )
    return rollup_df.filter(F.col("n") > 0).select(
        F.coalesce(
            F.substring(F.col("month").cast("string"), 1, 7), F.lit("all")
        ).alias("period"),
        "n",
        *[F.col("estimates")[i].alias(name) for i, name in enumerate(QUANTILES)],
    )

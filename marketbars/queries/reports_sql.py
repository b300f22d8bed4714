"""DuckDB reference SQL for the report queries."""

from marketbars.queries.shared_sql import (
    BARS_WITH_RETURNS,
    ENRICHED_BARS,
    WATCHLIST_MEMBERS,
    RETURNS,
    expand_template,
    last_non_null_sql,
)
from marketbars.schemas import SIGNALS

LATEST_BARS = f"SELECT * FROM ({ENRICHED_BARS}) QUALIFY date = max(date) OVER (PARTITION BY ticker)"

LATEST_SNAPSHOT = f"""
    SELECT ticker, max(date) AS last_date, ((SELECT max(date) FROM daily_bars) - max(date))::INT AS days_behind,
           {last_non_null_sql(["close", "daily_return", "cumulative_return", "rsi_14", "volume_ratio"])},
           max(date) FILTER (rsi_14 IS NOT NULL) AS rsi_date
    FROM ({ENRICHED_BARS}) GROUP BY ticker"""

REBASED_PRICES = """
    SELECT ticker, replace(ticker, '.SA', '') AS label, date,
           close / nullif(arg_min(close, date) OVER (PARTITION BY ticker), 0) * 100 AS rebased
    FROM daily_bars"""

INDICATOR_PANELS = f"""
    SELECT ticker, replace(ticker, '.SA', '') AS label, date, close, sma_20, sma_50, bb_upper, bb_lower, rsi_14,
           rsi_oversold, rsi_overbought
    FROM ({ENRICHED_BARS}) QUALIFY date > max(date) OVER (PARTITION BY ticker) - 180"""

_RESAMPLE_TEMPLATE = """
    SELECT ticker, '$' AS grain, date_trunc('$', date)::DATE AS period_start, arg_min(open, date) AS open,
           max(high) AS high, min(low) AS low, arg_max(close, date) AS close, sum(volume)::BIGINT AS volume,
           count(*) AS bars
    FROM daily_bars GROUP BY ticker, period_start"""

RESAMPLED_BARS = f"""
    SELECT *, (close / nullif(lag(close) OVER (PARTITION BY ticker, grain ORDER BY period_start), 0) - 1) * 100
              AS period_return
    FROM ({expand_template(_RESAMPLE_TEMPLATE, ["week", "month"], " UNION ALL ")})"""

RISK_SUMMARY = f"""
    WITH bars AS (
        SELECT *, if(peak > 0, (close / peak - 1) * 100, 0) AS drawdown
        FROM (SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY date) AS peak FROM ({BARS_WITH_RETURNS}))
    ), troughs AS (
        SELECT ticker, date AS trough_date, peak AS lost_peak FROM bars WHERE drawdown < 0
        QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY drawdown, date) = 1
    )
    SELECT ticker, stddev_samp(daily_return) * sqrt(252) AS volatility, min(daily_return) AS worst_return,
           min(drawdown) AS max_drawdown, min(date) FILTER (close = lost_peak) AS peak_date, trough_date,
           min(date) FILTER (date > trough_date AND close >= lost_peak) AS recovery_date
    FROM bars LEFT JOIN troughs USING (ticker) GROUP BY ticker, trough_date"""

ACTIVE_SIGNALS = f"""
    WITH latest AS ({LATEST_BARS})
    SELECT list_id, signal, list(ticker ORDER BY ticker) AS tickers, count(*) AS ticker_count
    FROM ({expand_template("SELECT ticker, '$' AS signal FROM latest WHERE $", SIGNALS, " UNION ALL ")})
    JOIN ({WATCHLIST_MEMBERS}) USING (ticker) GROUP BY list_id, signal"""

RETURN_MATRICES = f"""
    WITH returns AS ({RETURNS}),
    members AS (SELECT * FROM ({WATCHLIST_MEMBERS}) WHERE ticker IN (SELECT ticker FROM returns)),
    days AS (SELECT DISTINCT list_id, date FROM members JOIN returns USING (ticker))
    SELECT list_id, date, list(replace(ticker, '.SA', '') ORDER BY ticker) AS labels,
           list(daily_return ORDER BY ticker) AS daily_returns
    FROM days JOIN members USING (list_id) LEFT JOIN returns USING (ticker, date) GROUP BY list_id, date"""

WATCHLIST_INDEX = f"""
    SELECT *, 100 * product(1 + mean_return / 100) OVER (PARTITION BY list_id ORDER BY date) AS index_level FROM (
        SELECT list_id, date, count(*) AS members, avg(daily_return) AS mean_return
        FROM ({WATCHLIST_MEMBERS}) JOIN ({RETURNS}) USING (ticker) GROUP BY list_id, date
    )"""

MARKET_BREADTH = f"""
    SELECT *, (sum(advancers - decliners) OVER (ORDER BY date))::BIGINT AS advance_decline_line FROM (
        SELECT date, count(*) AS tickers, count(*) FILTER (daily_return > 0) AS advancers,
               count(*) FILTER (daily_return < 0) AS decliners, count(*) FILTER (daily_return = 0) AS unchanged,
               count(*) FILTER (sma_20 > sma_50) AS in_uptrend, count(*) FILTER (volume_ratio > 1.5) AS abnormal_volume,
               count(*) FILTER (golden_cross) AS golden_crosses, count(*) FILTER (death_cross) AS death_crosses,
               count(*) FILTER (rsi_oversold) AS oversold, count(*) FILTER (rsi_overbought) AS overbought,
               median(daily_return) AS median_return
        FROM ({ENRICHED_BARS}) GROUP BY date
    )"""

TOP_MOVERS = f"""
    WITH bars AS ({ENRICHED_BARS}), entries AS (
        SELECT *, 'gainers' AS board, daily_return AS score, -daily_return AS ordering FROM bars WHERE daily_return > 0
        UNION ALL SELECT *, 'losers', daily_return, daily_return FROM bars WHERE daily_return < 0
        UNION ALL SELECT *, 'volume', volume_ratio, -volume_ratio FROM bars WHERE volume_ratio > 1.5
    )
    SELECT date, board, (row_number() OVER (PARTITION BY date, board ORDER BY ordering, ticker))::INT AS place,
           ticker, score, close
    FROM entries QUALIFY place <= 10"""

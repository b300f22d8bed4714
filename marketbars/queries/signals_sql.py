"""DuckDB SQL equivalents of the signal queries."""

from marketbars.queries.shared_sql import (
    BARS_WITH_RETURNS,
    ENRICHED_BARS,
    expand_template,
    round_sql,
)
from marketbars.schemas import SIGNALS

CROSS_SIGNALS = f"""
    SELECT ticker, date, if(golden_cross, 'golden_cross', 'death_cross') AS signal,
           row_number() OVER (PARTITION BY ticker ORDER BY date) AS bar_no, close, sma_20, sma_50
    FROM ({ENRICHED_BARS}) QUALIFY golden_cross OR death_cross"""

CROSSOVER_TRADES = f"""
    WITH crosses AS ({CROSS_SIGNALS})
    SELECT buy.ticker, buy.date AS entry_date, buy.close AS entry_close, sell.date AS exit_date,
           sell.close AS exit_close, sell.bar_no - buy.bar_no AS bars_held,
           (sell.close / nullif(buy.close, 0) - 1) * 100 AS trade_return
    FROM (SELECT * FROM crosses WHERE signal = 'golden_cross') buy
    ASOF LEFT JOIN (SELECT * FROM crosses WHERE signal = 'death_cross') sell
        ON buy.ticker = sell.ticker AND buy.date < sell.date
    QUALIFY buy.date = min(buy.date) OVER (PARTITION BY buy.ticker, sell.date)"""


def _window_pair_sql(short_window: int, long_window: int) -> str:
    return f"""
    SELECT ticker, {short_window} AS short_window, {long_window} AS long_window,
           count(*) FILTER (fast > slow AND last_fast <= last_slow) AS golden_crosses,
           count(*) FILTER (fast < slow AND last_fast >= last_slow) AS death_crosses,
           count(*) FILTER (last_fast > last_slow) AS bars_held,
           coalesce(product(1 + daily_return / 100) FILTER (last_fast > last_slow), 1) AS growth
    FROM (
        SELECT *, lag(fast) OVER series AS last_fast, lag(slow) OVER series AS last_slow FROM (
            SELECT *, {round_sql(f"avg(close) OVER (days ROWS {short_window - 1} PRECEDING)", 4)} AS fast,
                   {round_sql(f"avg(close) OVER (days ROWS {long_window - 1} PRECEDING)", 4)} AS slow
            FROM ({BARS_WITH_RETURNS}) WINDOW days AS (PARTITION BY ticker ORDER BY date)
        ) WINDOW series AS (PARTITION BY ticker ORDER BY date)
    ) GROUP BY ticker"""


WINDOW_SWEEP = " UNION ALL ".join(
    _window_pair_sql(short, long) for short in (5, 10, 20) for long in (50, 100, 200)
)

BAND_BREAKOUTS = f"""
    SELECT ticker, date, side, close, bb_pct, volume_ratio, coalesce(volume_ratio > 1.5, false) AS confirmed
    FROM (SELECT *, CASE WHEN bb_pct > 1 THEN 'above' WHEN bb_pct < 0 THEN 'below' END AS side FROM ({ENRICHED_BARS}))
    QUALIFY side IS NOT NULL AND side IS DISTINCT FROM lag(side) OVER (PARTITION BY ticker ORDER BY date)"""

RSI_ZONE_EPISODES = f"""
    WITH zones AS (
        SELECT *, CASE WHEN rsi_14 < 30 THEN 'oversold' WHEN rsi_14 > 70 THEN 'overbought' END AS zone
        FROM ({ENRICHED_BARS})
    )
    SELECT ticker, zone, min(date) AS start_date, max(date) AS end_date, count(*) AS bars,
           if(zone = 'oversold', min(rsi_14), max(rsi_14)) AS extreme_rsi, max(date) = max(last_date) AS ongoing
    FROM (
        SELECT *, max(date) OVER (PARTITION BY ticker) AS last_date,
               row_number() OVER (PARTITION BY ticker ORDER BY date)
               - row_number() OVER (PARTITION BY ticker, zone ORDER BY date) AS island
        FROM zones
    ) WHERE zone IS NOT NULL GROUP BY ticker, zone, island"""

_FORWARD_RETURNS_TEMPLATE = """
    SELECT *, $ AS horizon,
           (lead(close, $) OVER (PARTITION BY ticker ORDER BY date) / nullif(close, 0) - 1) * 100 AS forward_return
    FROM bars"""

SIGNAL_FORWARD_RETURNS = f"""
    WITH bars AS (SELECT *, true AS all_bars FROM ({ENRICHED_BARS})),
    ahead AS ({expand_template(_FORWARD_RETURNS_TEMPLATE, ["1", "5", "20"], " UNION ALL ")})
    SELECT signal, horizon, count(*) AS events, avg(forward_return) AS mean_return,
           median(forward_return) AS median_return, count(*) FILTER (forward_return > 0) / count(*) AS share_up
    FROM ({expand_template("SELECT '$' AS signal, * FROM ahead WHERE $", [*SIGNALS, "all_bars"], " UNION ALL ")})
    WHERE forward_return IS NOT NULL GROUP BY signal, horizon"""

"""DuckDB SQL for the expected output of the streaming jobs once all input is processed."""

from marketbars.queries.reports_sql import LATEST_BARS
from marketbars.queries.runs_sql import DEDUPED_FILE_QUOTES
from marketbars.queries.shared_sql import (
    WATCHLIST_MEMBERS,
    TYPED_FEED,
    USABLE_QUOTES,
    DEDUPED_QUOTES,
)
from marketbars.queries.signals_sql import CROSS_SIGNALS

CURRENT_FILE_BARS = f"SELECT ticker, date, open, high, low, close, volume, file_id, line_no FROM ({DEDUPED_FILE_QUOTES})"

QUOTE_BOARD = f"""
    SELECT *, (close / nullif(prev_close, 0) - 1) * 100 AS change_pct FROM (
        SELECT ticker, date, close, volume, lag(date) OVER series AS prev_date, lag(close) OVER series AS prev_close
        FROM ({DEDUPED_QUOTES}) WINDOW series AS (PARTITION BY ticker ORDER BY date)
        QUALIFY lead(date) OVER series IS NULL
    )"""

CURRENT_INDICATORS = f"""
    SELECT ticker, date, bars, close, sma_20, sma_50, rsi_14, bb_upper, bb_lower, bb_pct, daily_return, volume_ratio,
           golden_cross, death_cross, rsi_oversold, rsi_overbought
    FROM ({LATEST_BARS}) JOIN (SELECT ticker, count(*) AS bars FROM daily_bars GROUP BY ticker) USING (ticker)"""

ACTIVE_ALERTS = f"""
    SELECT list_id, ticker, date, signal, close FROM ({CROSS_SIGNALS}) JOIN ({WATCHLIST_MEMBERS}) USING (ticker)"""

FEED_HEALTH = f"""
    SELECT to_timestamp(floor(epoch(received_at) / 600) * 600) AS window_start, count(*) AS row_count,
           count(*) FILTER (status <> 'ok') AS unusable_rows,
           count(*) FILTER (status = 'ok' AND close IS NULL) AS missing_closes,
           count(*) FILTER (status = 'ok' AND age > 7) AS backdated_rows,
           (max(age) FILTER (status = 'ok'))::INT AS max_age_days
    FROM (SELECT *, make_timestamp(epoch_us(received_at))::DATE - date AS age FROM ({TYPED_FEED}))
    GROUP BY window_start"""

OVERDUE_REQUESTS = f"""
    SELECT delivery_id, ticker, requested_at, answered_at, if(answered_at IS NULL, 'never', 'late') AS outcome
    FROM (SELECT delivery_id, requested_at, unnest(list_distinct(tickers)) AS ticker FROM deliveries)
    LEFT JOIN (
        SELECT delivery_id, ticker, min(received_at) AS answered_at FROM ({USABLE_QUOTES}) GROUP BY delivery_id, ticker
    ) USING (delivery_id, ticker)
    WHERE answered_at IS NULL OR answered_at > requested_at + INTERVAL 15 MINUTE"""

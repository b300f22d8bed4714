"""DuckDB reference SQL for the end-to-end jobs."""

from collections.abc import Iterable
from datetime import date

from marketbars.plans.daily import NOTHING_COLLECTED
from marketbars.queries.correlation_sql import WATCHLIST_CORRELATION
from marketbars.queries.defaults import COMPARED_DAYS, SCHEDULED_DAYS
from marketbars.queries.ingest_sql import (
    COLLECTED_QUOTES,
    DOWNLOAD_QUOTES,
    MISSING_TICKERS,
    RECEIVED_FILE_QUOTES,
    WATCHED_QUOTES,
)
from marketbars.queries.reports_sql import (
    INDICATOR_PANELS,
    LATEST_BARS,
    LATEST_SNAPSHOT,
    REBASED_PRICES,
)
from marketbars.queries.shared_sql import (
    IS_JUMP,
    WATCHLIST_MEMBERS,
    SUMMARY_VALUES,
    clean_bars_sql,
    enrich_sql,
    expand_template,
    last_non_null_sql,
    dedupe_sql,
)
from marketbars.queries.storage_sql import UPSERTED_BARS, back_adjust_sql
from marketbars.schemas import PRICES, SIGNALS
from marketbars.settings import IndicatorSettings

_RUN_KEYS = "run_date, ticker"


def _store_snapshots_sql(run_dates: Iterable[date]) -> str:
    as_of_template = f"""
    SELECT DATE '$' AS run_date, * FROM ({WATCHED_QUOTES})
    WHERE received_at <= TIMESTAMPTZ '$ 21:30:00+00' AND date > DATE '$' - INTERVAL 2 YEAR AND date <= DATE '$'"""
    deduped_sql = dedupe_sql(
        expand_template(as_of_template, map(str, run_dates), " UNION ALL "),
        keys=_RUN_KEYS,
    )
    return enrich_sql(clean_bars_sql(deduped_sql, _RUN_KEYS), keys=_RUN_KEYS)


def _active_flag_names_sql(flag_columns: Iterable[str]) -> str:
    return expand_template("if($, ['$'], [])", sorted(flag_columns), " || ")


DAILY_STORE = enrich_sql(clean_bars_sql(dedupe_sql(COLLECTED_QUOTES)))

SCHEDULED_SUMMARIES = f"""
    SELECT {_RUN_KEYS}, count(*) AS bars, min(date) AS first_date, max(date) AS last_date, {SUMMARY_VALUES}
    FROM ({_store_snapshots_sql(SCHEDULED_DAYS)}) GROUP BY {_RUN_KEYS}"""

TICKER_AUDIT = f"""
    WITH collected AS (
        SELECT ticker, sum(copies)::BIGINT AS quotes, count(*) AS days,
               count(*) * ({expand_template("(count($) = 0)::INT", PRICES, " + ")}) AS unfilled
        FROM ({dedupe_sql(COLLECTED_QUOTES)}) GROUP BY ticker
    ), stored AS (
        SELECT ticker, count(*) AS bars, count(*) FILTER ({IS_JUMP}) AS jumps
        FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close FROM ({DAILY_STORE}))
        GROUP BY ticker
    )
    SELECT ticker, if(bars > 0, 'stored', 'unpriced') AS outcome, quotes AS rows_collected,
           quotes - days AS duplicates_removed, unfilled AS cells_missing, coalesce(bars, 0) AS bars_stored,
           coalesce(jumps, 0) AS jumps
    FROM collected LEFT JOIN stored USING (ticker)
    UNION SELECT ticker, reason, 0, 0, 0, 0, 0 FROM ({MISSING_TICKERS})"""

STORE_CHANGES = f"""
    WITH stores AS MATERIALIZED (SELECT *, {_active_flag_names_sql(SIGNALS)} AS signals FROM ({_store_snapshots_sql(COMPARED_DAYS)}))
    SELECT ticker, date,
           CASE WHEN a.close IS NULL THEN 'added' WHEN b.close IS NULL THEN 'removed'
                WHEN a.volume <> b.volume OR {expand_template("abs(a.$ - b.$) > 1e-6", PRICES, " OR ")} THEN 'restated'
                WHEN a.signals <> b.signals THEN 'signals_changed' END AS change,
           a.close AS old_close, b.close AS new_close, a.signals AS old_signals, b.signals AS new_signals
    FROM (FROM stores WHERE run_date = DATE '{COMPARED_DAYS[0]}') a
    FULL JOIN (FROM stores WHERE run_date = DATE '{COMPARED_DAYS[1]}') b USING (ticker, date)
    WHERE change IS NOT NULL"""

ADJUSTED_HISTORY = f"""
    WITH adjusted AS MATERIALIZED ({back_adjust_sql(f"SELECT * EXCLUDE (action) FROM ({UPSERTED_BARS})")})
    SELECT bars.*, factor FROM ({enrich_sql("FROM adjusted", ordered=True)}) bars JOIN adjusted USING (ticker, date)"""

WATCHLIST_RUNS = f"""
    WITH lists AS (
        SELECT list_id, count(ticker) AS requested, count(quotes) AS collected, sum(bars) AS bars,
               count(bars) AS tickers
        FROM (SELECT DISTINCT * FROM watchlists)
        LEFT JOIN (SELECT ticker, count(*) AS quotes FROM ({COLLECTED_QUOTES}) GROUP BY ticker) USING (ticker)
        LEFT JOIN (SELECT ticker, count(*) AS bars FROM ({DAILY_STORE}) GROUP BY ticker) USING (ticker)
        GROUP BY list_id
    )
    SELECT list_id, 'success' AS status, requested, collected, coalesce(bars, 0)::BIGINT AS row_count,
           tickers AS ticker_count, 22 AS column_count, NULL::VARCHAR AS error
    FROM lists WHERE collected > 0
    UNION ALL
    SELECT list_id, 'error', requested, 0, NULL, NULL, NULL, '{NOTHING_COLLECTED}' FROM lists WHERE collected = 0"""

DEDUPED_FILE_QUOTES = dedupe_sql(
    RECEIVED_FILE_QUOTES, "received_at DESC, file_id DESC, line_no"
)

FILE_SUMMARY = f"""
    SELECT ticker, count(*) AS bars, max(date) AS last_date, {SUMMARY_VALUES}
    FROM ({enrich_sql(clean_bars_sql(DEDUPED_FILE_QUOTES))}) GROUP BY ticker"""

_DOWNLOAD_KEYS = "download_id, ticker"
_DOWNLOAD_BARS = clean_bars_sql(
    dedupe_sql(DOWNLOAD_QUOTES, "seq", _DOWNLOAD_KEYS), _DOWNLOAD_KEYS
)

DOWNLOAD_SUMMARIES = f"""
    SELECT {_DOWNLOAD_KEYS}, count(*) AS bars, max(date) AS last_date, {SUMMARY_VALUES}
    FROM ({enrich_sql(_DOWNLOAD_BARS, keys=_DOWNLOAD_KEYS)}) GROUP BY {_DOWNLOAD_KEYS}"""

DOWNLOAD_MATRICES = f"""
    PIVOT (
        WITH returns AS MATERIALIZED (
            SELECT download_id, date, replace(ticker, '.SA', '') AS label, daily_return AS value
            FROM ({enrich_sql(_DOWNLOAD_BARS, keys=_DOWNLOAD_KEYS)}) WHERE daily_return IS NOT NULL
        )
        SELECT download_id, 'returns' AS matrix, date::VARCHAR AS row_label, lower(label) AS name, value FROM returns
        UNION ALL
        SELECT download_id, 'correlation', a.label, lower(b.label),
               CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END
        FROM returns a JOIN returns b USING (download_id, date) GROUP BY download_id, a.label, b.label
    ) ON name USING max(value)"""

TWO_STORE_ANALYSIS = f"""
    SELECT 'custom' AS store, ticker, 'rsi_7' AS rsi_column,
           {last_non_null_sql(["close", "daily_return", "cumulative_return", "rsi", "volume_ratio"])},
           arg_max({_active_flag_names_sql(["rsi_oversold", "rsi_overbought"])}, date) AS signals,
           ['bb_lower', 'bb_upper', 'close', 'rsi_7', 'sma_20'] AS panel_columns,
           count(*) FILTER (date > last_date - 180) AS panel_bars
    FROM (
        SELECT *, rsi_7 AS rsi, max(date) OVER (PARTITION BY ticker) AS last_date
        FROM ({enrich_sql("FROM daily_bars", IndicatorSettings(rsi_window=7))})
    ) GROUP BY ticker
    UNION ALL
    SELECT 'plain', ticker, NULL, arg_max(close, date), NULL, NULL, NULL, NULL, [], [], 0
    FROM daily_bars GROUP BY ticker"""

ANALYSIS_OVERVIEW = f"""
    SELECT list_id, ticker, replace(ticker, '.SA', '') AS label, close, daily_return, cumulative_return, rsi_14,
           volume_ratio, signals, rebased, panel_bars, coalesce(strong_peers, 0) AS strong_peers
    FROM ({WATCHLIST_MEMBERS})
    JOIN ({LATEST_SNAPSHOT}) USING (ticker)
    JOIN (SELECT ticker, {_active_flag_names_sql(SIGNALS)} AS signals FROM ({LATEST_BARS})) USING (ticker)
    JOIN (SELECT ticker, arg_max(rebased, date) AS rebased FROM ({REBASED_PRICES}) GROUP BY ticker) USING (ticker)
    JOIN (SELECT ticker, count(*) AS panel_bars FROM ({INDICATOR_PANELS}) GROUP BY ticker) USING (ticker)
    LEFT JOIN (
        SELECT list_id, ticker_a AS ticker, count(*) AS strong_peers FROM ({WATCHLIST_CORRELATION})
        WHERE strong AND ticker_a <> ticker_b GROUP BY list_id, ticker_a
    ) USING (list_id, ticker)"""

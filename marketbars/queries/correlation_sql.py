"""DuckDB reference SQL for the correlation queries."""

from marketbars.queries.defaults import BENCHMARK
from marketbars.queries.shared_sql import WATCHLIST_MEMBERS, RETURNS

_CORRELATION_EXPR = """
    CASE WHEN min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
         THEN corr(a.daily_return, b.daily_return) END"""

RETURN_CORRELATION = f"""
    WITH returns AS ({RETURNS})
    SELECT *, coalesce(abs(corr) >= 0.7, false) AS strong FROM (
        SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_obs, {_CORRELATION_EXPR} AS corr
        FROM returns a JOIN returns b ON a.date = b.date AND a.ticker <= b.ticker GROUP BY a.ticker, b.ticker
    )"""

WATCHLIST_CORRELATION = f"""
    WITH returns AS ({RETURNS}),
    members AS (SELECT * FROM ({WATCHLIST_MEMBERS}) WHERE ticker IN (SELECT ticker FROM returns)),
    pairs AS (SELECT list_id, a.ticker AS ticker_a, b.ticker AS ticker_b FROM members a JOIN members b USING (list_id)),
    measured AS (
        SELECT ticker_a, ticker_b, count(*) AS n_obs, {_CORRELATION_EXPR} AS corr
        FROM (SELECT DISTINCT ticker_a, ticker_b FROM pairs)
        JOIN returns a ON a.ticker = ticker_a JOIN returns b ON b.ticker = ticker_b AND a.date = b.date
        GROUP BY ticker_a, ticker_b
    )
    SELECT list_id, ticker_a, ticker_b, coalesce(n_obs, 0) AS n_obs, corr, coalesce(abs(corr) >= 0.7, false) AS strong
    FROM pairs LEFT JOIN measured USING (ticker_a, ticker_b)"""

COMPARABLE_PAIRS = f"""
    SELECT DISTINCT ticker_a, ticker_b, n_obs, corr FROM ({WATCHLIST_CORRELATION})
    WHERE ticker_a <> ticker_b AND n_obs >= 50 AND corr IS NOT NULL"""

TOP_PEERS = f"""
    SELECT ticker_a AS ticker,
           (row_number() OVER (PARTITION BY ticker_a ORDER BY round(corr, 6) DESC, ticker_b))::INT AS place,
           ticker_b AS peer, n_obs, corr
    FROM ({COMPARABLE_PAIRS}) QUALIFY place <= 5"""

CORRELATION_CLUSTERS = f"""
    WITH RECURSIVE linked AS MATERIALIZED (SELECT * FROM ({COMPARABLE_PAIRS}) WHERE abs(corr) >= 0.7),
    reach AS (
        SELECT ticker, ticker AS reached FROM daily_bars
        UNION SELECT ticker, ticker_b FROM reach JOIN linked ON reached = ticker_a
    )
    SELECT ticker, min(reached) AS cluster_id, count(*) AS cluster_size,
           (SELECT count(*) FROM linked WHERE ticker_a = ticker) AS links
    FROM reach GROUP BY ticker"""

BENCHMARK_BETA = f"""
    WITH returns AS ({RETURNS}), fits AS (
        SELECT a.ticker, count(*) AS n_obs, min(b.daily_return) < max(b.daily_return) AS sloped,
               regr_slope(a.daily_return, b.daily_return) AS beta,
               regr_intercept(a.daily_return, b.daily_return) AS alpha, {_CORRELATION_EXPR} AS corr
        FROM returns a JOIN returns b ON a.date = b.date AND b.ticker = '{BENCHMARK}' GROUP BY a.ticker
    )
    SELECT ticker, coalesce(n_obs, 0) AS n_obs, if(sloped, beta, NULL) AS beta, if(sloped, alpha, NULL) AS alpha, corr
    FROM (SELECT DISTINCT ticker FROM daily_bars) LEFT JOIN fits USING (ticker)"""

ROLLING_BENCHMARK_CORRELATION = f"""
    WITH returns AS ({RETURNS})
    SELECT a.ticker, a.date, a.daily_return, b.daily_return AS benchmark_return, count(*) OVER recent AS n_obs,
           CASE WHEN min(a.daily_return) OVER recent < max(a.daily_return) OVER recent
                 AND min(b.daily_return) OVER recent < max(b.daily_return) OVER recent
                THEN corr(a.daily_return, b.daily_return) OVER recent END AS corr
    FROM returns a JOIN returns b ON a.date = b.date AND b.ticker = '{BENCHMARK}' AND a.ticker <> b.ticker
    WINDOW recent AS (PARTITION BY a.ticker ORDER BY a.date ROWS 49 PRECEDING)"""

"""DuckDB reference SQL for the data quality queries."""

from marketbars.queries.shared_sql import BARS_WITH_RETURNS, IS_JUMP, DEDUPED_QUOTES

FLAGGED_JUMPS = f"""
    SELECT ticker, date, close, prev_close, close / nullif(prev_close, 0) - 1 AS change, {IS_JUMP} AS is_jump
    FROM ({BARS_WITH_RETURNS})"""

EXPLAINED_JUMPS = f"""
    WITH ways AS (
        SELECT *, CASE WHEN {IS_JUMP} THEN close > prev_close END AS upward FROM ({BARS_WITH_RETURNS})
    ), jumps AS (
        SELECT *, lag(upward) OVER series <> upward AS rebound, lead(upward) OVER series <> upward AS bad_tick
        FROM ways WINDOW series AS (PARTITION BY ticker ORDER BY date) QUALIFY upward IS NOT NULL
    ), splits AS (
        SELECT DISTINCT * FROM corporate_actions WHERE kind = 'split' AND isfinite(amount) AND amount > 0
    )
    SELECT ticker, date, close, prev_close, split_ratio,
           CASE WHEN split_ratio IS NOT NULL THEN 'split' WHEN rebound THEN 'rebound' WHEN bad_tick THEN 'bad_tick'
                ELSE 'unexplained' END AS cause
    FROM (
        SELECT *, (SELECT product(amount) FROM splits s
                   WHERE s.ticker = j.ticker AND ex_date > prev_date AND ex_date <= date) AS split_ratio
        FROM jumps j
    )"""

RULE_VIOLATIONS = """
    SELECT *, 'non_positive_price' AS rule FROM daily_bars WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
    UNION ALL SELECT *, 'high_below_low' FROM daily_bars WHERE high < low
    UNION ALL SELECT *, 'open_outside_range' FROM daily_bars WHERE open < low OR open > high
    UNION ALL SELECT *, 'close_outside_range' FROM daily_bars WHERE close < low OR close > high
    UNION ALL SELECT *, 'negative_volume' FROM daily_bars WHERE volume < 0"""

MISSING_SESSIONS = f"""
    SELECT ticker, min(market_day) AS gap_start, max(market_day) AS gap_end, count(*) AS sessions
    FROM ({BARS_WITH_RETURNS})
    JOIN (SELECT DISTINCT date AS market_day FROM daily_bars) ON market_day > prev_date AND market_day < date
    GROUP BY ticker, date"""

STALE_PRICE_RUNS = """
    SELECT ticker, min(date) AS start_date, max(date) AS end_date, count(*) AS bars, close,
           count(*) FILTER (volume = 0) AS zero_volume_bars, max(date) = max(last_date) AS ongoing
    FROM (
        SELECT *, max(date) OVER (PARTITION BY ticker) AS last_date,
               row_number() OVER (PARTITION BY ticker ORDER BY date)
               - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS island
        FROM daily_bars
    ) GROUP BY ticker, close, island HAVING count(*) >= 5"""

FEED_MISMATCHES = f"""
    WITH feed AS ({DEDUPED_QUOTES}), spans AS (
        SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM feed GROUP BY ticker
        UNION ALL SELECT ticker, min(date), max(date) FROM daily_bars GROUP BY ticker
    ), shared AS (
        SELECT ticker, max(first_date) AS first_date, min(last_date) AS last_date
        FROM spans GROUP BY ticker HAVING count(*) = 2
    )
    SELECT ticker, date,
           CASE WHEN s.volume IS NULL THEN 'only_in_feed' WHEN f.volume IS NULL THEN 'only_in_store'
                WHEN f.close IS NULL THEN 'close_missing' WHEN abs(f.close - s.close) > 0.005 THEN 'close_differs'
                WHEN f.volume <> s.volume THEN 'volume_differs' END AS finding,
           f.close AS feed_close, s.close AS store_close, f.volume AS feed_volume, s.volume AS store_volume
    FROM feed f FULL JOIN daily_bars s USING (ticker, date) JOIN shared USING (ticker)
    WHERE date BETWEEN first_date AND last_date AND finding IS NOT NULL"""

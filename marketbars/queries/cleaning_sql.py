"""DuckDB reference SQL for the cleaning queries."""

from marketbars.queries.shared_sql import (
    CLEAN_BARS,
    IS_JUMP,
    TYPED_FEED,
    DEDUPED_QUOTES,
    expand_template,
)
from marketbars.schemas import PRICES

TYPED_QUOTES = f"SELECT seq, ticker, date, open, high, low, close, volume, status FROM ({TYPED_FEED})"

DEDUPED_BARS = f"SELECT ticker, date, open, high, low, close, volume, seq, delivery_id, copies FROM ({DEDUPED_QUOTES})"

_CELLS = f"""
    WITH winners AS ({DEDUPED_QUOTES}),
    cells AS ({expand_template("SELECT ticker, date, '$' AS field, $ AS price FROM winners", PRICES, " UNION ALL ")})"""

FILLED_PRICES = f"""{_CELLS}, known AS (SELECT * FROM cells WHERE price IS NOT NULL)
    SELECT gap.ticker, gap.date, gap.field, coalesce(earlier.price, later.price) AS price,
           coalesce(earlier.date, later.date) AS source_date,
           CASE WHEN earlier.date IS NOT NULL THEN 'forward' WHEN later.date IS NOT NULL THEN 'backward'
                ELSE 'none' END AS direction
    FROM (SELECT * FROM cells WHERE price IS NULL) gap
    ASOF LEFT JOIN known earlier
        ON gap.ticker = earlier.ticker AND gap.field = earlier.field AND gap.date > earlier.date
    ASOF LEFT JOIN known later ON gap.ticker = later.ticker AND gap.field = later.field AND gap.date < later.date"""

UNPRICED_TICKERS = f"""{_CELLS}
    SELECT ticker, list(field ORDER BY field) AS missing_fields, bars_lost, first_date, last_date FROM (
        SELECT ticker, field, count(*) AS bars_lost, min(date) AS first_date, max(date) AS last_date
        FROM cells GROUP BY ticker, field HAVING count(price) = 0
    ) GROUP BY ticker, bars_lost, first_date, last_date"""

CLEANING_REPORT = f"""
    WITH fills AS ({FILLED_PRICES}),
    bars AS (SELECT close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close FROM ({CLEAN_BARS}))
    SELECT (SELECT count(*) FROM quote_feed) AS rows_in,
           (SELECT count(*) FROM ({TYPED_FEED}) WHERE status <> 'ok') AS rows_unusable,
           (SELECT coalesce(sum(copies - 1), 0)::BIGINT FROM ({DEDUPED_QUOTES})) AS duplicates_removed,
           (SELECT count(price) FROM fills) AS cells_filled,
           (SELECT count(*) - count(price) FROM fills) AS cells_missing,
           (SELECT coalesce(sum(bars_lost), 0)::BIGINT FROM ({UNPRICED_TICKERS})) AS rows_unpriced,
           (SELECT count(*) FROM bars WHERE {IS_JUMP}) AS jumps,
           (SELECT count(*) FROM bars) AS rows_out"""

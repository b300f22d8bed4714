"""DuckDB SQL equivalents of the storage queries."""

from marketbars.queries.defaults import (
    AUDIT_TIMESTAMP,
    CHARTED_TICKER,
    HISTORY_UPDATED_AT,
)
from marketbars.queries.reports_sql import INDICATOR_PANELS
from marketbars.queries.shared_sql import (
    CLEAN_BARS,
    ENRICHED_BARS,
    SUMMARY_VALUES,
    USABLE_QUOTES,
    DEDUPED_QUOTES,
    expand_template,
)
from marketbars.schemas import PRICES, VALUES

STORED_BARS = "SELECT ticker, date, open, high, low, close, volume FROM daily_bars"

CHARTED_TICKER_BARS = (
    f"SELECT * FROM ({ENRICHED_BARS}) WHERE ticker = '{CHARTED_TICKER}'"
)

CHARTED_TICKER_PANEL = (
    f"SELECT * FROM ({INDICATOR_PANELS}) WHERE ticker = '{CHARTED_TICKER}'"
)

TICKER_SUMMARY = f"""
    SELECT ticker, {SUMMARY_VALUES}, TIMESTAMPTZ '{HISTORY_UPDATED_AT}' AS updated_at
    FROM ({ENRICHED_BARS}) GROUP BY ticker"""

UPSERTED_BARS = f"""
    SELECT ticker, date, {expand_template("coalesce(fresh.$, kept.$) AS $", VALUES)},
           CASE WHEN kept.close IS NULL THEN 'inserted' WHEN fresh.close IS NULL THEN 'kept'
                WHEN {expand_template("fresh.$ = kept.$", VALUES, " AND ")} THEN 'unchanged' ELSE 'updated' END AS action
    FROM daily_bars kept FULL JOIN ({CLEAN_BARS}) fresh USING (ticker, date)"""

COMPACTION_COUNTS = f"""
    SELECT ticker, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
           count(DISTINCT delivery_id) AS deliveries_kept, sum(volume)::BIGINT AS volume_after
    FROM ({DEDUPED_QUOTES}) GROUP BY ticker"""

BAR_REVISIONS = f"""
    WITH versions AS (
        SELECT * FROM ({USABLE_QUOTES}) QUALIFY seq = min(seq) OVER (PARTITION BY ticker, date, received_at)
    ), changes AS (
        SELECT * FROM versions WINDOW bar AS (PARTITION BY ticker, date ORDER BY received_at)
        QUALIFY row_number() OVER bar = 1 OR {expand_template("($ IS DISTINCT FROM lag($) OVER bar)", VALUES, " OR ")}
    )
    SELECT ticker, date, (row_number() OVER bar)::INT AS revision, open, high, low, close, volume,
           received_at AS valid_from, lead(received_at) OVER bar AS valid_to
    FROM changes WINDOW bar AS (PARTITION BY ticker, date ORDER BY received_at)"""

BARS_AS_OF = f"""
    SELECT * FROM ({BAR_REVISIONS}) WHERE valid_from <= TIMESTAMPTZ '{AUDIT_TIMESTAMP}'
    QUALIFY revision = max(revision) OVER (PARTITION BY ticker, date)"""


def back_adjust_sql(bars: str) -> str:
    return f"""
    WITH bars AS MATERIALIZED ({bars}), actions AS (
        SELECT *, (SELECT arg_max(close, date) FROM bars b WHERE b.ticker = a.ticker AND date < ex_date) AS close_before
        FROM (SELECT DISTINCT * FROM corporate_actions) a
        WHERE isfinite(amount) AND amount > 0 AND ex_date <= (SELECT max(date) FROM bars b WHERE b.ticker = a.ticker)
    ), steps AS (
        SELECT ticker, ex_date, if(kind = 'split', 1 / amount, 1 - amount / close_before) AS step FROM actions
        WHERE kind = 'split' OR (kind = 'dividend' AND amount < close_before)
    ), factors AS (
        SELECT ticker, ex_date, product(step) AS step FROM steps GROUP BY ALL
    )
    SELECT ticker, date, {expand_template("$ * factor AS $", PRICES)}, volume, factor FROM (
        SELECT b.*, coalesce(product(step ORDER BY ex_date DESC), 1) AS factor
        FROM bars b LEFT JOIN factors f ON b.ticker = f.ticker AND ex_date > date GROUP BY ALL
    )"""


BACK_ADJUSTED_BARS = back_adjust_sql(STORED_BARS)

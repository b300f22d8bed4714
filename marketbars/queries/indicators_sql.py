"""DuckDB reference SQL for the indicator queries."""

from marketbars.queries.defaults import SHORT_TERM_SETTINGS
from marketbars.queries.shared_sql import ENRICHED_BARS, enrich_sql, last_non_null_sql

MOVING_AVERAGES = f"SELECT ticker, date, close, sma_20, sma_50 FROM ({ENRICHED_BARS})"

RSI_ZONES = (
    f"SELECT ticker, date, rsi_14, rsi_oversold, rsi_overbought FROM ({ENRICHED_BARS})"
)

BOLLINGER_BANDS = (
    f"SELECT ticker, date, bb_upper, bb_mid, bb_lower, bb_pct FROM ({ENRICHED_BARS})"
)

BAR_RETURNS = (
    f"SELECT ticker, date, daily_return, cumulative_return FROM ({ENRICHED_BARS})"
)

VOLUME_RATIOS = f"""
    SELECT ticker, date, volume, volume_sma_20, volume_ratio, coalesce(volume_ratio > 1.5, false) AS abnormal
    FROM ({ENRICHED_BARS})"""

SHORT_TERM_SUMMARY = f"""
    SELECT ticker,
           {last_non_null_sql(["close", "sma_10", "sma_30", "rsi_7", "bb_upper", "bb_lower", "bb_pct", "volume_ratio"])},
           {last_non_null_sql(["golden_cross", "death_cross"])}
    FROM ({enrich_sql("SELECT * FROM daily_bars", SHORT_TERM_SETTINGS)}) GROUP BY ticker"""

EXPONENTIAL_INDICATORS = """
    WITH RECURSIVE bars AS MATERIALIZED (
        SELECT ticker, date, close, close - lag(close) OVER series AS change, row_number() OVER series AS bar_no
        FROM daily_bars WINDOW series AS (PARTITION BY ticker ORDER BY date)
    ), steps AS (
        SELECT ticker, date, bar_no, close AS ema_20, close AS ema_50, NULL::DOUBLE AS gain, NULL::DOUBLE AS loss
        FROM bars WHERE bar_no = 1
        UNION ALL
        SELECT b.ticker, b.date, b.bar_no, ema_20 + 2 / 21 * (close - ema_20), ema_50 + 2 / 51 * (close - ema_50),
               coalesce((13 * gain + greatest(change, 0)) / 14, greatest(change, 0)),
               coalesce((13 * loss + greatest(-change, 0)) / 14, greatest(-change, 0))
        FROM steps s JOIN bars b ON b.ticker = s.ticker AND b.bar_no = s.bar_no + 1
    )
    SELECT ticker, date, ema_20, ema_50, CASE WHEN loss > 0 THEN 100 * gain / (gain + loss) END AS wilder_rsi_14
    FROM steps"""

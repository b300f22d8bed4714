"""DuckDB reference SQL for the rows that the models score, excluding model output columns."""

from marketbars.queries.defaults import TRAINING_CUTOFF
from marketbars.queries.shared_sql import BARS_WITH_RETURNS, ENRICHED_BARS, IS_JUMP

_FROM_CUTOFF = f"date >= DATE '{TRAINING_CUTOFF}'"

NEXT_DIRECTION_LABELS = f"""
    SELECT ticker, date, lead(close) OVER (PARTITION BY ticker ORDER BY date) > close AS went_up
    FROM daily_bars QUALIFY went_up IS NOT NULL AND {_FROM_CUTOFF}"""

NEXT_VOLUME_LABELS = f"""
    SELECT ticker, date, lead(volume) OVER (PARTITION BY ticker ORDER BY date) AS next_volume, volume_sma_20
    FROM ({ENRICHED_BARS}) QUALIFY next_volume IS NOT NULL AND {_FROM_CUTOFF}"""

LABELLED_JUMPS = f"""
    SELECT ticker, date, EXISTS (
        SELECT 1 FROM corporate_actions a
        WHERE a.ticker = b.ticker AND kind = 'split' AND ex_date > prev_date AND ex_date <= date
    ) AS is_split
    FROM ({BARS_WITH_RETURNS}) b WHERE {IS_JUMP} AND {_FROM_CUTOFF}"""

TICKER_PROFILES = f"""
    SELECT ticker, median(abs(daily_return)) AS typical_move, avg(ln(1 + greatest(close * volume, 0))) AS liquidity
    FROM ({BARS_WITH_RETURNS}) GROUP BY ticker HAVING count(daily_return) >= 50"""

SCORED_BARS = f"SELECT ticker, date, {IS_JUMP} AS is_jump FROM ({BARS_WITH_RETURNS})"

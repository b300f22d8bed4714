"""DuckDB SQL for the steps that many queries share."""

from __future__ import annotations

from collections.abc import Iterable

from marketbars.queries.defaults import RUN_PERIOD
from marketbars.schemas import PRICES
from marketbars.settings import DEFAULTS, IndicatorSettings


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """The template once for each name, which stands in for ``$``."""
    return separator.join(template.replace("$", name) for name in names)


def round_sql(value: str, places: int) -> str:
    return f"(round_even(({value}) * 1e{places}, 0) / 1e{places} + 0e0)"


def parse_number_sql(text: str) -> str:
    decimal = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast(trim({text}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{decimal}') AND isfinite({value}) THEN {value} END"


def parse_date_sql(text: str) -> str:
    value = f"try_cast({text} AS DATE)"
    return f"CASE WHEN strftime({value}, '%Y-%m-%d') = {text} AND length({text}) = 10 THEN {value} END"


def last_non_null_sql(names: Iterable[str]) -> str:
    return expand_template("arg_max($, date) FILTER ($ IS NOT NULL) AS $", names)


def dedupe_sql(
    quotes: str, order: str = "received_at DESC, seq", keys: str = "ticker"
) -> str:
    return f"""
    SELECT *, count(*) OVER (PARTITION BY {keys}, date) AS copies FROM ({quotes})
    QUALIFY row_number() OVER (PARTITION BY {keys}, date ORDER BY {order}) = 1"""


def clean_bars_sql(winners: str, keys: str = "ticker") -> str:
    nearest = "coalesce(last_value($ IGNORE NULLS) OVER back, first_value($ IGNORE NULLS) OVER ahead) AS $"
    filled = expand_template(nearest, PRICES)
    return f"""
    SELECT * FROM (
        SELECT {keys}, date, {filled}, volume FROM ({winners})
        WINDOW back AS (PARTITION BY {keys} ORDER BY date ROWS UNBOUNDED PRECEDING),
               ahead AS (PARTITION BY {keys} ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    ) WHERE {expand_template("$ IS NOT NULL", PRICES, " AND ")}"""


def enrich_sql(
    bars: str,
    settings: IndicatorSettings = DEFAULTS,
    keys: str = "ticker",
    ordered: bool = False,
) -> str:
    """With ``ordered``, closes are added in date order as the jobs add them, so that a mean on a tie rounds alike."""
    short = settings.short_sma
    long = settings.long_sma
    rsi = settings.rsi
    mean_volume = settings.volume_sma
    series = f"PARTITION BY {keys} ORDER BY date"

    def last(count: int) -> str:
        return f"OVER ({series} ROWS {count - 1} PRECEDING)"

    def mean_close(count: int) -> str:
        return (
            f"list_avg(list(close) {last(count)})"
            if ordered
            else f"avg(close) {last(count)}"
        )

    mean = mean_close(settings.band_window)
    reach = f"2 * stddev_samp(close) {last(settings.band_window)}"
    gain, loss = (
        f"avg((abs(change) {sign} change) / 2) {last(settings.rsi_window)}"
        for sign in "+-"
    )
    return f"""
    SELECT {keys}, date, open, high, low, close, volume, {short}, {long}, {rsi}, bb_upper, bb_mid, bb_lower,
           {round_sql("(close - bb_lower) / nullif(bb_upper - bb_lower, 0)", 4)} AS bb_pct,
           daily_return,
           CASE WHEN daily_return IS NOT NULL THEN {round_sql("(growth - 1) * 100", 4)} END AS cumulative_return,
           {mean_volume}, {round_sql(f"volume / nullif({mean_volume}, 0)", 3)} AS volume_ratio,
           golden_cross, death_cross,
           coalesce({rsi} < 30, false) AS rsi_oversold, coalesce({rsi} > 70, false) AS rsi_overbought
    FROM (
        SELECT *, {round_sql(f"100 - 100 / (1 + {gain} / nullif({loss}, 0))", 2)} AS {rsi},
               product(1 + daily_return / 100) OVER ({series}) AS growth,
               coalesce({short} > {long} AND lag({short} <= {long}) OVER ({series}), false) AS golden_cross,
               coalesce({short} < {long} AND lag({short} >= {long}) OVER ({series}), false) AS death_cross
        FROM (
            SELECT *, close - lag(close) OVER ({series}) AS change,
                   {round_sql(mean_close(settings.short_window), 4)} AS {short},
                   {round_sql(mean_close(settings.long_window), 4)} AS {long},
                   {round_sql(f"{mean} + {reach}", 4)} AS bb_upper,
                   {round_sql(mean, 4)} AS bb_mid,
                   {round_sql(f"{mean} - {reach}", 4)} AS bb_lower,
                   {round_sql(f"(close / nullif(lag(close) OVER ({series}), 0) - 1) * 100", 4)} AS daily_return,
                   round_even(avg(volume) {last(settings.volume_window)}, 0)::BIGINT AS {mean_volume}
            FROM ({bars})
        )
    )"""


TYPED_VALUES = (
    expand_template(parse_number_sql("$") + " AS $", PRICES)
    + f", coalesce(try_cast(trunc({parse_number_sql('volume')}) AS BIGINT), 0) AS volume"
)
IN_RUN_PERIOD = (
    f"date > DATE '{RUN_PERIOD.after}' AND date <= DATE '{RUN_PERIOD.through}'"
)
IS_JUMP = "coalesce(abs(close / nullif(prev_close, 0) - 1) > 0.5 OR (prev_close = 0 AND close <> 0), false)"
SUMMARY_VALUES = last_non_null_sql(
    "close daily_return cumulative_return volume volume_ratio rsi_14 sma_20 sma_50 golden_cross death_cross".split()
)

TYPED_FEED = f"""
    SELECT seq, delivery_id, received_at, ticker, {parse_date_sql("f.date")} AS date, {TYPED_VALUES},
           {parse_number_sql("adj_close")} AS adj_close,
           CASE WHEN coalesce(trim(f.ticker, ' '), '') = '' THEN 'no_ticker'
                WHEN f.date IS NULL THEN 'no_date'
                WHEN {parse_date_sql("f.date")} IS NULL THEN 'bad_date'
                WHEN coalesce(f.open, f.high, f.low, f.close, f.volume) IS NULL THEN 'empty'
                ELSE 'ok' END AS status
    FROM quote_feed f"""
USABLE_QUOTES = f"SELECT * FROM ({TYPED_FEED}) WHERE status = 'ok'"
DEDUPED_QUOTES = dedupe_sql(USABLE_QUOTES)
CLEAN_BARS = clean_bars_sql(DEDUPED_QUOTES)

ENRICHED_BARS = enrich_sql("SELECT * FROM daily_bars")
BARS_WITH_RETURNS = f"""
    SELECT *, {round_sql("(close / nullif(prev_close, 0) - 1) * 100", 4)} AS daily_return FROM (
        SELECT *, lag(close) OVER series AS prev_close, lag(date) OVER series AS prev_date
        FROM daily_bars WINDOW series AS (PARTITION BY ticker ORDER BY date)
    )"""
RETURNS = f"SELECT ticker, date, daily_return FROM ({BARS_WITH_RETURNS}) WHERE daily_return IS NOT NULL"
WATCHLIST_MEMBERS = (
    "SELECT DISTINCT list_id, ticker FROM watchlists WHERE ticker IS NOT NULL"
)

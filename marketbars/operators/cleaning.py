"""Clean raw quotes into bars: cast types, deduplicate by ticker and date, and fill missing prices."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.numeric import finite_or_null, is_jump
from marketbars.functions.parsing import (
    parse_date,
    parse_number,
    parse_volume,
    truncate_volume,
)
from marketbars.functions.reshape import prevent_inlining, true_condition_names
from marketbars.functions.series import TICKER, SeriesKey, date_if_valid
from marketbars.functions.text import is_blank
from marketbars.operators.keyed import dedupe_by_key
from marketbars.schemas import BAR_COLUMNS, PRICES, VALUES, has_column, require_columns

# Statuses of rows that lack a valid (ticker, date) key.
REJECTED_STATUSES = ("no_ticker", "no_date", "bad_date")

# Deduplication keeps the latest delivery or file, and the first row within it.
_DEDUP_DESC_COLUMNS = ("received_at", "file_id")
_DEDUP_ASC_COLUMNS = ("seq", "line_no")
_LINEAGE_COLUMNS = ("seq", "delivery_id", "received_at", "file_id", "line_no")


def coerce_types(raw_df: DataFrame) -> DataFrame:
    """Cast raw columns, string or already typed, to the bar schema and add a validation ``status``.

    The status is the first match among no_ticker, no_date, bad_date, empty (all values missing)
    and ok. Invalid prices become null and invalid volumes 0. Rejected rows keep their original text
    in ``raw``, and all rows keep ``date_text``. Extra columns are dropped, except ``adj_close`` and
    the lineage columns.
    """
    require_columns(raw_df)
    dtypes = {name.lower(): data_type for name, data_type in raw_df.dtypes}
    price_cols = [*PRICES, "adj_close"] if has_column(raw_df, "adj_close") else PRICES
    parsed_date = (
        parse_date(F.col("date"))
        if dtypes["date"] == "string"
        else F.col("date").cast("date")
    )
    ticker = F.col("ticker").cast("string")
    status = (
        F.when(is_blank(ticker), "no_ticker")
        .when(F.isnull("date"), "no_date")
        .when(F.isnull("_day"), "bad_date")
        .when(
            reduce(operator.and_, [_is_missing(name, dtypes[name]) for name in VALUES]),
            "empty",
        )
        .otherwise("ok")
    )
    raw_values = F.struct(
        *[
            F.col(name).cast("string").alias(name)
            for name in ("date", *price_cols, "volume")
        ]
    )
    return raw_df.withColumn("_day", prevent_inlining(parsed_date)).select(
        *[F.col(name).alias(name) for name in _LINEAGE_COLUMNS if name in dtypes],
        ticker.alias("ticker"),
        F.col("_day").alias("date"),
        *[_parse_price(name, dtypes[name]).alias(name) for name in price_cols],
        _parse_volume(dtypes["volume"]).alias("volume"),
        status.alias("status"),
        F.when(status.isin(*REJECTED_STATUSES), raw_values).alias("raw"),
        (
            F.col("date") if dtypes["date"] == "string" else parsed_date.cast("string")
        ).alias("date_text"),
    )


def filter_usable_quotes(typed_df: DataFrame) -> DataFrame:
    """Filter the output of ``coerce_types`` to rows with a ticker, a date and at least one value."""
    return typed_df.filter(F.col("status") == "ok").drop("status", "raw", "date_text")


def parse_usable_quotes(raw_df: DataFrame) -> DataFrame:
    return filter_usable_quotes(coerce_types(raw_df))


def get_rejected_quotes(typed_df: DataFrame) -> DataFrame:
    """Return the ``coerce_types`` rows to quarantine, with their original values and a rejection ``reason``."""
    lineage_cols = [name for name in _LINEAGE_COLUMNS if name in typed_df.columns]
    rejected_df = typed_df.filter(F.col("status").isin(*REJECTED_STATUSES))
    return rejected_df.select(
        *lineage_cols, "ticker", "raw.*", F.col("status").alias("reason")
    )


def preaggregate_quotes(
    typed_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Pre-aggregate the output of ``coerce_types`` to what a run needs, so the feed is parsed only once.

    Usable and empty rows are deduplicated per bar and status, while distinct rejected rows are all kept.
    ``copies`` holds the input row count, and ``group_cols`` extends the deduplication key. Split the result
    with ``extract_deduped_bars`` and ``extract_rejected_quotes``.
    """
    lineage_cols = [name for name in _LINEAGE_COLUMNS if name in typed_df.columns]
    reject_struct = F.when(
        F.col("status").isin(*REJECTED_STATUSES),
        F.struct(*lineage_cols, "ticker", "raw.*"),
    )
    df = typed_df.select(
        *lineage_cols,
        *BAR_COLUMNS,
        "status",
        reject_struct.alias("reject"),
        *group_cols,
    ).drop("delivery_id")
    return dedupe_bars(df, SeriesKey(("ticker", "status", "reject", *group_cols))).drop(
        *lineage_cols
    )


def preaggregate_quotes_by_cutoff(
    typed_df: DataFrame, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Compute ``preaggregate_quotes`` as of each cutoff in a single pass.

    Each row is valid from ``valid_from`` until ``valid_to``. Duplicates are grouped by the earliest cutoff
    that includes them. The row kept for a later cutoff arrived later, so it supersedes the previous version.
    """
    first_cutoff = F.coalesce(
        *[
            F.when(F.col("received_at") <= cutoff, cutoff)
            for cutoff in map(F.lit, sorted(cutoffs))
        ]
    )
    received_df = typed_df.filter(
        F.col("received_at") <= F.lit(max(cutoffs))
    ).withColumn("valid_from", first_cutoff)
    version_window = Window.partitionBy("ticker", "status", "reject", "date").orderBy(
        "valid_from"
    )
    return preaggregate_quotes(received_df, ["valid_from"]).withColumns(
        {
            "copies": F.sum("copies").over(version_window),
            "valid_to": F.lead("valid_from").over(version_window),
        }
    )


def extract_deduped_bars(preaggregated_df: DataFrame) -> DataFrame:
    """Extract the usable bars from pre-aggregated quotes, matching the output of ``dedupe_bars``."""
    return preaggregated_df.filter(F.col("status") == "ok").select(
        *BAR_COLUMNS, "copies"
    )


def extract_rejected_quotes(preaggregated_df: DataFrame) -> DataFrame:
    """Extract the rejected rows from pre-aggregated quotes, matching the output of ``get_rejected_quotes``."""
    rejected_df = preaggregated_df.filter(F.col("status").isin(*REJECTED_STATUSES))
    exploded_df = rejected_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return exploded_df.select("reject.*", F.col("status").alias("reason"))


def arrival_precedence(quotes: DataFrame) -> list[Column]:
    """Build the expressions that rank duplicate bars, using the lineage columns present in ``quotes``."""
    desc_cols = [F.col(name) for name in _DEDUP_DESC_COLUMNS if name in quotes.columns]
    return desc_cols + [
        F.bitwise_not(name) for name in _DEDUP_ASC_COLUMNS if name in quotes.columns
    ]


def dedupe_bars(quotes: DataFrame, series: SeriesKey = TICKER) -> DataFrame:
    """Deduplicate by ticker and date, counting input rows in ``copies``. The kept row may have null prices."""
    return dedupe_by_key(
        quotes, [*series.keys, "date"], arrival_precedence(quotes), count_as="copies"
    )


def get_unadjusted_bars(raw_df: DataFrame) -> DataFrame:
    """Parse and deduplicate the usable raw rows, keeping the quoted prices unadjusted."""
    return dedupe_bars(parse_usable_quotes(raw_df.drop("adj_close")))


def fill_prices(bars: DataFrame, series: SeriesKey = TICKER) -> DataFrame:
    """Forward-fill each price column, then backfill any leading nulls."""
    return bars.withColumns(
        {name: _nearest_non_null(F.col(name), series) for name in PRICES}
    )


def drop_unpriced(bars: DataFrame) -> DataFrame:
    """Drop bars with a null price. After filling, this only removes whole tickers with an all-null column."""
    return bars.dropna(subset=list(PRICES))


def clean_deduped_bars(
    deduped_bars: DataFrame, series: SeriesKey = TICKER
) -> DataFrame:
    """Fill missing prices in the output of ``dedupe_bars`` and drop bars that remain unpriced."""
    return drop_unpriced(
        fill_prices(deduped_bars.select(*series.keys, "date", *VALUES), series)
    )


def clean_bars(raw_df: DataFrame) -> DataFrame:
    """Run the full cleaning stage. Price jumps are kept, volume is not filled and no dates are added."""
    return clean_deduped_bars(get_unadjusted_bars(raw_df))


def get_filled_prices(deduped_bars: DataFrame) -> DataFrame:
    """Return the fill value, source date and fill direction for each missing price."""
    fill_structs = [
        F.struct(
            F.lit(name).alias("field"),
            F.isnull(name).alias("missing"),
            _nearest_non_null(F.col(name), TICKER).alias("price"),
            _nearest_non_null(date_if_valid(name), TICKER).alias("source_date"),
        )
        for name in PRICES
    ]
    direction = (
        F.when(F.col("source_date") < F.col("date"), "forward")
        .when(F.col("source_date") > F.col("date"), "backward")
        .otherwise("none")
    )
    return (
        deduped_bars.withColumn("cells", F.array(*fill_structs))
        .filter(_count_missing_prices() > 0)
        .select("ticker", "date", F.inline("cells"))
        .filter("missing")
        .select(
            "ticker",
            "date",
            "field",
            "price",
            "source_date",
            direction.alias("direction"),
        )
    )


def find_unpriced_tickers(deduped_bars: DataFrame) -> DataFrame:
    """Return the tickers that cleaning drops because a price column is null on all their dates."""
    ticker_stats_df = deduped_bars.groupBy("ticker").agg(
        true_condition_names({name: F.count(name) == 0 for name in PRICES}).alias(
            "missing_fields"
        ),
        F.count("*").alias("bars_lost"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return ticker_stats_df.filter(F.size("missing_fields") > 0)


def cleaning_account(deduped_bars: DataFrame) -> DataFrame:
    """Compute per-ticker cleaning statistics from the output of ``dedupe_bars``.

    rows_usable = duplicates_removed + rows_unpriced + rows_out. Prices need not be filled first: only an all-null
    column stays missing, and a filled close repeats an adjacent value, so only delivered closes can jump.
    """
    preceding_window = TICKER.by_date.rowsBetween(Window.unboundedPreceding, -1)
    null_flags = {f"no_{name}": F.isnull(name) for name in PRICES}
    bars = deduped_bars.withColumns(null_flags).select(
        "ticker", "date", "close", "copies", *null_flags
    )
    bars = bars.withColumn(
        "jump",
        is_jump(
            F.col("close"), F.last("close", ignorenulls=True).over(preceding_window)
        ),
    )
    row_count = F.count("*")
    null_counts = [F.count_if(name) for name in null_flags]
    unfilled_count = reduce(
        operator.add,
        [F.when(count == row_count, row_count).otherwise(0) for count in null_counts],
    )
    is_priced = unfilled_count == 0
    return bars.groupBy("ticker").agg(
        F.sum("copies").alias("rows_usable"),
        F.sum(F.col("copies") - 1).alias("duplicates_removed"),
        (reduce(operator.add, null_counts) - unfilled_count).alias("cells_filled"),
        unfilled_count.alias("cells_missing"),
        F.when(is_priced, 0).otherwise(row_count).alias("rows_unpriced"),
        F.when(is_priced, F.count_if("jump")).otherwise(0).alias("jumps"),
        F.when(is_priced, row_count).otherwise(0).alias("rows_out"),
    )


def build_cleaning_report(preaggregated_df: DataFrame) -> DataFrame:
    """Build a single-row report that reconciles row counts, given the output of ``preaggregate_quotes``.

    rows_in = rows_unusable + duplicates_removed + rows_unpriced + rows_out.
    """
    stats_df = cleaning_account(extract_deduped_bars(preaggregated_df)).drop("ticker")
    unusable_df = preaggregated_df.filter(F.col("status") != "ok").select(
        F.col("copies").alias("rows_unusable")
    )
    return stats_df.unionByName(unusable_df, allowMissingColumns=True).agg(
        (
            _sum_or_zero(F.col("rows_usable")) + _sum_or_zero(F.col("rows_unusable"))
        ).alias("rows_in"),
        *[
            _sum_or_zero(F.col(name)).alias(name)
            for name in ("rows_unusable", *stats_df.columns[1:])
        ],
    )


def _is_missing(name: str, data_type: str) -> Column:
    return (
        F.isnull(name) | F.isnan(name)
        if data_type in ("float", "double")
        else F.isnull(name)
    )


def _parse_price(name: str, data_type: str) -> Column:
    return (
        parse_number(F.col(name))
        if data_type == "string"
        else finite_or_null(F.col(name).cast("double"))
    )


def _parse_volume(data_type: str) -> Column:
    if data_type in ("float", "double"):
        return truncate_volume(F.col("volume"))
    if data_type == "string":
        return parse_volume(F.col("volume"))
    return F.coalesce(F.col("volume").try_cast("bigint"), F.lit(0))


def _nearest_non_null(value: Column, series: SeriesKey) -> Column:
    """Forward-fill, then backfill leading nulls from the series' first non-null value, found in one pass."""
    forward_filled = F.last(value, ignorenulls=True).over(series.so_far)
    return F.coalesce(
        forward_filled, F.first(value, ignorenulls=True).over(series.whole)
    )


def _count_missing_prices() -> Column:
    return reduce(operator.add, [F.isnull(name).cast("int") for name in PRICES])


def _sum_or_zero(count: Column) -> Column:
    return F.coalesce(F.sum(count), F.lit(0))

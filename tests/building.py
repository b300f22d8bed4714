"""Builders for small test inputs. All tickers and prices in the tests are synthetic."""

from datetime import date, datetime, timedelta, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketbars import schemas

FIRST_DAY = date(2024, 1, 1)
NOON = datetime(2024, 6, 3, 12, tzinfo=timezone.utc)


def day(offset):
    return FIRST_DAY + timedelta(days=int(offset))


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def bar_rows(ticker, closes, volumes=None, first_day=0):
    """Build bar rows for consecutive days, skipping days whose close is None."""
    volumes = [100] * len(closes) if volumes is None else volumes
    return [
        (ticker, day(first_day + offset), *[float(close)] * 4, int(volume))
        for offset, (close, volume) in enumerate(zip(closes, volumes))
        if close is not None
    ]


def bars(spark, *series):
    return make_df(spark, [row for rows in series for row in rows], schemas.DAILY_BARS)


def closes_from(returns):
    return 100 * np.cumprod(1 + np.asarray(returns) / 100)


def generate_market_rows(
    num_tickers, num_days, seed, market_volatility=1.0, num_sectors=3
):
    """Generate bars driven by market and sector factors, with staggered listing dates and some missing days."""
    rng = np.random.default_rng(seed)
    market_returns = rng.normal(0, market_volatility, num_days)
    sector_returns = rng.normal(0, 1.2, (num_sectors, num_days))
    rows = []
    for i in range(num_tickers):
        closes = closes_from(
            market_returns
            + sector_returns[i % num_sectors]
            + rng.normal(0, rng.uniform(0.3, 2), num_days)
        )
        is_traded = (rng.random(num_days) > 0.03) & (
            np.arange(num_days) >= rng.integers(0, num_days // 4)
        )
        volumes = rng.integers(0, 10_000, num_days)
        rows += bar_rows(f"T{i:03d}", np.where(is_traded, closes, None), volumes)
    return rows


def make_quote_row(ticker, day_offset, close, minutes=0, **overrides):
    """Build a feed row with identical OHLC prices, received ``minutes`` after ``NOON``."""
    price = None if close is None else str(close)
    row = dict(
        delivery_id=1,
        received_at=NOON + timedelta(minutes=minutes),
        ticker=ticker,
        date=str(day(day_offset)),
    )
    return (
        row
        | dict(open=price, high=price, low=price, close=price, volume="100")
        | overrides
    )


def add_sequence_numbers(quotes, first_seq=1):
    return [{"seq": seq, **row} for seq, row in enumerate(quotes, first_seq)]


def feed(spark, *quotes):
    return make_df(spark, add_sequence_numbers(quotes), schemas.QUOTE_FEED)


def with_read_counter(df):
    """Return a DataFrame with the same rows, and an accumulator that counts the rows Spark reads from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def column(df, name):
    """Collect a column's values, ordered by ticker and date."""
    return [
        row[name]
        for row in sorted(df.collect(), key=lambda row: (row.ticker, row.date))
    ]


def collect_sorted_tuples(df, *names):
    return sorted((tuple(row) for row in df.select(*names).collect()), key=repr)

"""Read the input tables with explicit schemas."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketbars import schemas
from marketbars.functions.times import utc_day
from marketbars.schemas import require_columns
from marketbars.sources.files import literal_path
from marketbars.sources.workspace import session_setting, stage

BARS_PER_TASK = 250_000


def read_parquet_with_schema(
    spark: SparkSession, path: str, schema: str, optional: Iterable[str] = ()
) -> DataFrame:
    """Read Parquet with an explicit schema, dropping extra columns and failing on missing required ones.

    Spark would fill a missing column with nulls, so the column names in the files are validated first.
    """
    df = spark.read.schema(schema).parquet(path)
    require_columns(spark.read.parquet(path), set(df.columns) - set(optional))
    return df


def read_quote_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the provider's raw quotes. If ``adj_close`` is missing, prices are treated as already adjusted."""
    return _repartition_small_input(
        read_parquet_with_schema(
            spark, path, schemas.QUOTE_FEED, optional=["adj_close"]
        ),
        "seq",
    )


def read_daily_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read cleaned bars, one per ticker and date, partitioned by ticker for window functions."""
    return repartition_by_ticker(
        read_parquet_with_schema(spark, path, schemas.DAILY_BARS)
    )


def read_quote_file_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive table of delivered CSV files, which has one row per file."""
    return _repartition_small_input(
        read_parquet_with_schema(spark, path, schemas.QUOTE_FILES), "file_id"
    )


def read_wide_quotes(spark: SparkSession, path: str) -> DataFrame:
    """Read wide-format downloads. The schema is inferred because the column names depend on the tickers."""
    return _repartition_small_input(
        require_columns(spark.read.parquet(path), ["seq", "download_id", "date"]), "seq"
    )


def read_ticker_folders(spark: SparkSession, path: str) -> DataFrame:
    """Read bars from ``ticker=<symbol>`` Parquet partitions written by another tool, such as pandas.

    Non-Parquet files are ignored. pandas stores dates as nanosecond timestamps, which Spark can only read
    with a legacy session config; the bars are staged so that the config can be restored afterwards.
    """
    with (
        session_setting(spark, "spark.sql.legacy.parquet.nanosAsLong", "true"),
        session_setting(
            spark, "spark.sql.sources.partitionColumnTypeInference.enabled", "false"
        ),
    ):
        raw_df = require_columns(
            spark.read.option("pathGlobFilter", "*.parquet").parquet(path)
        )
        bars = raw_df.select(*schemas.BAR_COLUMNS).toDF(*schemas.BAR_COLUMNS)
        if dict(bars.dtypes)["date"] == "bigint":
            bars = bars.withColumn(
                "date", utc_day(F.timestamp_micros(F.expr("date div 1000")))
            )
        return stage(bars, "imported-bars")


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a landing folder with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def list_batch_files(
    spark: SparkSession, checkpoint: str, batch_number: int
) -> DataFrame:
    """Return the ``uri`` of each file in a micro-batch, from the checkpoint log of a stream with one file source."""
    log_path = f"{literal_path(checkpoint)}/sources/0/{batch_number}{{,.compact}}"
    entries = spark.read.schema("path string, batchId bigint").json(log_path)
    return entries.where(F.col("batchId") == batch_number).select(
        F.col("path").alias("uri")
    )


def create_watchlist(spark: SparkSession, tickers: Iterable[str]) -> DataFrame:
    """Create a watchlists table containing a single list of the given tickers."""
    ticker_array = F.lit(list(tickers)).cast("array<string>")
    return spark.range(1).select(
        F.col("id").alias("list_id"), F.explode(ticker_array).alias("ticker")
    )


def repartition_by_ticker(bars: DataFrame, row_count: int | None = None) -> DataFrame:
    """Hash-partition stored bars by ticker across all cores, targeting at most ``BARS_PER_TASK`` rows per task.

    Windows and aggregations by ticker then need no further shuffle. Spark would size that shuffle by compressed
    bytes, and bars compress so well that each task would sort millions of rows. If ``row_count`` is omitted,
    it comes from the Parquet footers.
    """
    cores = bars.sparkSession.sparkContext.defaultParallelism
    row_count = bars.count() if row_count is None else row_count
    return bars.repartition(
        cores * max(1, math.ceil(row_count / (cores * BARS_PER_TASK))), "ticker"
    )


def _repartition_small_input(df: DataFrame, key: str) -> DataFrame:
    """Repartition an input across all cores if it has fewer partitions than there are cores.

    Such an input is at most a few megabytes per core; larger inputs are returned unchanged. The partition
    key must not be prone to skew; a unique ID works best.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if df.rdd.getNumPartitions() < cores else df


@dataclass(frozen=True)
class DataFolder:
    """A folder that holds each input table as ``<name>.parquet``."""

    spark: SparkSession
    path: str

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def quote_feed(self) -> DataFrame:
        return read_quote_feed(self.spark, self.table_path("quote_feed"))

    def quote_files(self) -> DataFrame:
        return read_quote_file_table(self.spark, self.table_path("quote_files"))

    def wide_quotes(self) -> DataFrame:
        return read_wide_quotes(self.spark, self.table_path("wide_quotes"))

    def deliveries(self) -> DataFrame:
        return read_parquet_with_schema(
            self.spark, self.table_path("deliveries"), schemas.DELIVERIES
        )

    def daily_bars(self) -> DataFrame:
        return read_daily_bars(self.spark, self.table_path("daily_bars"))

    def corporate_actions(self) -> DataFrame:
        return read_parquet_with_schema(
            self.spark, self.table_path("corporate_actions"), schemas.CORPORATE_ACTIONS
        )

    def watchlists(self) -> DataFrame:
        return read_parquet_with_schema(
            self.spark, self.table_path("watchlists"), schemas.WATCHLISTS
        )

"""The bar store: Snappy Parquet partitioned by ticker and sorted by date within each ticker.

A full overwrite produces a standard dataset that any Parquet reader can open::

    <store>/version=00000002-.../ticker=ABCD3.SA/part-....snappy.parquet

Saving a subset of tickers writes an incremental dataset alongside it and lists those tickers under ``_replaced``.
The save is atomic and leaves other tickers' files untouched. Loading is a single scan that excludes replaced rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketbars.errors import TickerNotFoundError
from marketbars.functions.series import TICKER
from marketbars.schemas import BAR_KEY, require_columns
from marketbars.sources.files import HadoopFolder, literal_path
from marketbars.sources.ticker_folders import (
    FULL_TICKER,
    STAND_IN,
    is_valid_partition_value,
    partition_folder_name,
    read_partitions_distributed,
    write_ticker_partitions,
    write_partitions_lazily,
)
from marketbars.sources.versions import VersionPart, Version, VersionLog
from marketbars.sources.workspace import run_concurrently, stage

_REPLACED_TICKERS_PATH = "_replaced/tickers"

# An aggregation that must consume all of its input bars.
SummaryFn = Callable[[DataFrame], DataFrame]


class BarStore:
    """Versioned storage for the bars of many tickers under one folder.

    By default there is one partition per ticker, regardless of cardinality. With ``buckets``, the store is instead
    hash-partitioned by ticker into that many buckets, which suits jobs that write often. Saves and appends follow
    the store's existing layout, which is transparent to readers.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        self._spark = spark
        self._versions = VersionLog(spark, path)
        self._buckets = buckets
        self.path = self._versions.path

    def version(self) -> str | None:
        """Return the name of the current version, or None before the first write."""
        latest = self._versions.latest()
        return latest.name if latest else None

    def replace(self, bars: DataFrame) -> str:
        """Overwrite the store with ``bars`` and return the path of the dataset containing exactly those bars."""
        with self._versions.publish(
            require_columns(bars, BAR_KEY).schema, buckets=self._buckets
        ) as version:
            self._write(bars, version)
        return version.path

    def replace_and_summarize(
        self, bars: DataFrame, summarize: SummaryFn
    ) -> tuple[str, DataFrame]:
        """Like ``replace``, but also return a summary of the written bars without recomputing them."""
        with self._versions.publish(
            require_columns(bars, BAR_KEY).schema, buckets=self._buckets
        ) as version:
            if not self._buckets and (
                root := HadoopFolder(self._spark, version.path).mounted_path()
            ):
                written_bars = write_partitions_lazily(bars, root)
            else:
                self._write(bars, version)
                written_bars = self._standing(version, version.parts)
            summary = stage(summarize(written_bars), "store-summary")
        return version.path, summary

    def save(self, bars: DataFrame, tickers: DataFrame | None = None) -> None:
        """Overwrite the history of each ticker in ``bars``, leaving other tickers unchanged.

        Pass ``tickers`` to avoid computing ``bars`` twice. It must include every ticker in ``bars``;
        any listed ticker that has no bars is deleted.
        """
        self._add(bars, (bars if tickers is None else tickers).select("ticker"))

    def append(self, bars: DataFrame) -> None:
        """Append bars for new dates."""
        self._add(bars, None)

    def load(self, version: str | None = None, selective: bool = False) -> DataFrame:
        """Load all bars as of the latest or the given version. Unrelated files in the store's folders are ignored.

        Use ``selective`` for highly selective queries: per-file overhead is higher, but filters are always pushed down.
        """
        snapshot = (
            self._versions.named(version)
            if version
            else self._versions.require_latest()
        )
        return self._standing(snapshot, snapshot.parts, selective=selective)

    def last_written(self) -> DataFrame:
        """Return the bars of the latest write, including any earlier incremental writes compacted into it."""
        latest = self._versions.require_latest()
        return self._scan(latest, [latest.parts[-1].partitions]).select(
            *latest.schema.names
        )

    def no_bars(self) -> DataFrame:
        """Return an empty DataFrame with the store's schema, without listing any partitions."""
        return self._spark.createDataFrame(
            [], self._versions.require_latest().schema
        ).limit(0)

    def load_ticker(self, ticker: str) -> DataFrame:
        """Load the bars of one ticker by exact match, listing and reading only its partitions."""
        latest = self._versions.require_latest()
        replaced_tickers, min_version = self._replaced(latest, latest.parts), None
        if replaced_tickers is not None:
            min_version = (
                replaced_tickers.filter(F.col("ticker") == ticker)
                .agg(F.max("by_version"))
                .first()[0]
            )
        parts = [
            part for part in latest.parts if part.name >= f"version={min_version or ''}"
        ]
        if partition_paths := self._existing(
            parts, self._folder_of(ticker, latest.tags["buckets"])
        ):
            bars = self._scan(latest, map(literal_path, partition_paths)).filter(
                F.col("ticker") == ticker
            )
            if not bars.isEmpty():
                return bars.select(*latest.schema.names)
        raise TickerNotFoundError(f"No bars of ticker {ticker!r} in {self.path}")

    def superseded(self) -> list[str]:
        """Return the folders that new readers no longer use, for a retention job to expire."""
        return self._versions.superseded()

    def _add(self, bars: DataFrame, replaced_tickers: DataFrame | None) -> None:
        latest = self._versions.latest()
        if latest is None:
            self.replace(bars)
            return
        if _column_types(bars.schema) != _column_types(latest.schema):
            raise ValueError(
                f"{self.path} holds {latest.schema.simpleString()}, not {bars.schema.simpleString()}"
            )
        retained_parts, compacted_parts = latest.split_for_addition()
        if compacted_parts:
            bars = self._standing(
                latest, compacted_parts, less=replaced_tickers
            ).unionByName(bars)
        if (previously_replaced := self._replaced(latest, compacted_parts)) is not None:
            replaced_tickers = (
                previously_replaced.select("ticker")
                if replaced_tickers is None
                else previously_replaced.select("ticker").union(replaced_tickers)
            )
        with self._versions.publish(
            latest.schema, retained_parts, compacted_parts, **latest.tags
        ) as version:
            self._write(bars.select(*latest.schema.names), version)
            if replaced_tickers is not None:
                tombstones = replaced_tickers.distinct().withColumn(
                    "by_version", F.lit(version.name.partition("=")[2])
                )
                tombstones.write.parquet(f"{version.path}/{_REPLACED_TICKERS_PATH}")

    def _write(self, bars: DataFrame, version: Version) -> None:
        def write_sorted(df: DataFrame, path: str, *partition_cols: str) -> None:
            # Unlike repartition, the window avoids a shuffle when the bars are already partitioned by ticker.
            numbered_df = df.withColumn("_bar", TICKER.bar_number())
            sorted_df = numbered_df.sortWithinPartitions(
                *dict.fromkeys([*partition_cols, "ticker", "_bar"])
            ).drop("_bar")
            output_df = (
                sorted_df
                if partition_cols
                else sorted_df.withColumnRenamed("ticker", FULL_TICKER)
            )
            output_df.write.parquet(
                path, partitionBy=list(partition_cols), compression="snappy"
            )

        if version.tags["buckets"]:
            write_sorted(
                bars.withColumn(
                    "bucket", _bucket_id(F.col("ticker"), version.tags["buckets"])
                ),
                version.path,
                "bucket",
            )
            return
        if root := HadoopFolder(self._spark, version.path).mounted_path():
            write_ticker_partitions(bars, root)
            return
        is_valid = is_valid_partition_value(F.col("ticker"))
        overflow_bars = bars.filter(~is_valid)
        _, all_valid = run_concurrently(
            self._spark,
            lambda: write_sorted(bars.filter(is_valid), version.path, "ticker"),
            overflow_bars.isEmpty,
        )
        if not all_valid:
            write_sorted(overflow_bars, f"{version.path}/ticker={STAND_IN}")

    def _standing(
        self,
        snapshot: Version,
        parts: Sequence[VersionPart],
        less: DataFrame | None = None,
        selective: bool = False,
    ) -> DataFrame:
        """Read the current bars in ``parts``, excluding rows replaced by a later part and tickers in ``less``."""
        bars = self._read(snapshot, parts, selective)
        replaced_tickers = self._replaced(snapshot, parts)
        if replaced_tickers is not None:
            is_superseded = (bars["ticker"] == replaced_tickers["ticker"]) & (
                bars["version"] < replaced_tickers["by_version"]
            )
            bars = bars.join(replaced_tickers, is_superseded, "left_anti")
        return (
            bars if less is None else bars.join(less, "ticker", "left_anti")
        ).select(*snapshot.schema.names)

    def _read(
        self, snapshot: Version, parts: Sequence[VersionPart], selective: bool
    ) -> DataFrame:
        bars = None
        if not (selective or snapshot.tags["buckets"]) and (
            root := HadoopFolder(self._spark, self.path).mounted_path()
        ):
            bars = read_partitions_distributed(
                self._spark, [f"{root}/{part.name}" for part in parts], snapshot.schema
            )
        return (
            self._scan(snapshot, [part.partitions for part in parts])
            if bars is None
            else bars
        )

    def _replaced(
        self, snapshot: Version, parts: Sequence[VersionPart]
    ) -> DataFrame | None:
        paths = self._existing(parts, _REPLACED_TICKERS_PATH)
        return (
            self._versions.scan(
                paths, "ticker string, by_version string", partitioned=False
            )
            if paths
            else None
        )

    def _scan(self, snapshot: Version, patterns: Iterable[str]) -> DataFrame:
        """Read with the stored schema so that a ticker such as 00700 is not inferred as a number."""
        schema = StructType(
            [
                *snapshot.schema,
                *[StructField(name, StringType()) for name in (FULL_TICKER, "version")],
            ]
        )
        bars = self._versions.scan(patterns, schema, partitioned=True)
        if not self._existing(snapshot.parts, f"ticker={STAND_IN}"):
            return bars
        return bars.withColumn(
            "ticker", F.coalesce(F.nullif("ticker", F.lit(STAND_IN)), FULL_TICKER)
        )

    def _existing(self, parts: Iterable[VersionPart], subfolder: str) -> list[str]:
        """Return the relative path of ``subfolder`` in each part where it exists."""
        return list(
            filter(
                HadoopFolder(self._spark, self.path).contains,
                [f"{part.name}/{subfolder}" for part in parts],
            )
        )

    def _folder_of(self, ticker: str, buckets: int | None) -> str:
        partition_expr = (
            _bucket_id(F.lit(ticker), buckets)
            if buckets
            else is_valid_partition_value(F.lit(ticker))
        )
        result = self._spark.range(1, numPartitions=1).select(partition_expr).first()[0]
        if buckets:
            return f"bucket={result}"
        return partition_folder_name(ticker if result else STAND_IN)


def _bucket_id(ticker: Column, buckets: int) -> Column:
    """Compute the bucket ID with the same hash as ``repartition``, so that each task writes to few buckets."""
    return F.pmod(F.hash(ticker), F.lit(buckets))


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}

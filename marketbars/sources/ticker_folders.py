"""Name a store's ``ticker=...`` partition folders, and write and read them on a mounted file system.

On such file systems Hadoop spawns three processes per folder to set permissions, and its commit then moves the
folders one by one. That costs far more than writing a ticker's few hundred bars, so tasks write the same layout
directly with Arrow. Spark's reader likewise spends longer listing and opening these small files than reading them.
"""

from __future__ import annotations

import hashlib
import math
import os
import uuid
from collections.abc import Iterator, Sequence
from pathlib import Path
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketbars.functions.series import TICKER

# A malformed ticker may be too long for a folder name or may not round-trip as one. Such bars share an overflow
# partition with this placeholder value, and their original ticker is stored in a data column.
STAND_IN = "__OVERFLOW__"
FULL_TICKER = "full_ticker"

# Characters that Spark and Hive percent-encode in partition folder names.
_ESCAPED_IN_FOLDERS = "\"#%'*/:=?[\\]^{\x7f" + "".join(map(chr, range(1, 32)))
_MAX_NAME_BYTES = 255 - len("ticker=")

FOLDERS_PER_TASK = 500
_BARS_PER_BATCH = 10_000
# Types that Arrow and Spark read identically, regardless of which one wrote the file.
_PLAIN_TYPES = {"string", "date", "double", "float", "bigint", "int", "boolean"}


def is_valid_partition_value(ticker: Column) -> Column:
    """Check whether a ticker can be used as a partition folder name.

    An escaped character takes three bytes, so the exact escaped length is only needed for long tickers.
    """
    total_bytes = F.octet_length(ticker)
    unescaped_bytes = F.octet_length(F.translate(ticker, _ESCAPED_IN_FOLDERS, ""))
    within_limit = (total_bytes * 3 <= _MAX_NAME_BYTES) | (
        total_bytes * 3 - unescaped_bytes * 2 <= _MAX_NAME_BYTES
    )
    is_reserved = ticker.isin(
        "", STAND_IN, "__HIVE_DEFAULT_PARTITION__"
    ) | ticker.contains("\0")
    return ticker.isNotNull() & within_limit & ~is_reserved


def partition_folder_name(ticker: str) -> str:
    return "ticker=" + "".join(
        f"%{ord(char):02X}" if char in _ESCAPED_IN_FOLDERS else char for char in ticker
    )


def write_ticker_partitions(bars: DataFrame, root: str) -> int:
    """Write one date-sorted file per ticker under ``root`` and return the bar count. Only counts reach the driver.

    Bars already partitioned by ticker are not reshuffled. Writes are idempotent: a retried task writes the same files.
    """

    def write_and_count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"bars": [sum(map(len, _write_and_yield_batches(batches, root)))]}
        )

    return sum(
        row.bars
        for row in _with_write_flags(bars)
        .mapInArrow(write_and_count, "bars bigint")
        .collect()
    )


def write_partitions_lazily(bars: DataFrame, root: str) -> DataFrame:
    """Return the same bars; fully evaluating them writes the ``write_ticker_partitions`` files as a side effect."""
    return _with_write_flags(bars).mapInArrow(
        lambda batches: _write_and_yield_batches(batches, root), bars.schema
    )


def read_partitions_distributed(
    spark: SparkSession, roots: Sequence[str], schema: StructType
) -> DataFrame | None:
    """Read all bars under the ``version=...`` folders in ``roots``, adding a ``version`` column.

    Files are listed and read on the executors. Return None when Spark's reader is the better choice: when there
    are few partitions, or a column's type is not in ``_PLAIN_TYPES``.
    """
    folder_count = sum(1 for root in roots for _ in _list_partition_folders(root))
    names = schema.names
    if (
        folder_count <= FOLDERS_PER_TASK
        or not {field.dataType.simpleString() for field in schema} <= _PLAIN_TYPES
    ):
        return None

    def read_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_tables, buffered_rows = [], 0
        for partition in (row for batch in batches for row in batch.to_pylist()):
            for table in _read_partition_files(names, **partition):
                buffered_tables.append(table)
                buffered_rows += len(table)
                if buffered_rows >= _BARS_PER_BATCH:
                    yield from pa.concat_tables(
                        buffered_tables
                    ).combine_chunks().to_batches()
                    buffered_tables, buffered_rows = [], 0
        if buffered_tables:
            yield from pa.concat_tables(buffered_tables).combine_chunks().to_batches()

    parallelism = spark.sparkContext.defaultParallelism
    # An RDD has no size estimate. Given a DataFrame of paths, Spark would estimate the bars small enough to broadcast.
    folders_rdd = spark.sparkContext.parallelize(roots, len(roots)).flatMap(
        _list_partition_folders
    )
    repartitioned_rdd = folders_rdd.partitionBy(
        parallelism * math.ceil(folder_count / (parallelism * FOLDERS_PER_TASK))
    )
    output_schema = StructType(
        [*schema.toNullable(), StructField("version", StringType())]
    )
    return spark.createDataFrame(
        repartitioned_rdd, "folder string, version string"
    ).mapInArrow(read_folders, output_schema)


def _list_partition_folders(root: str) -> Iterator[tuple[str, str]]:
    """Yield ``(path, version)`` for each ticker partition in a version folder."""
    version = root.rpartition("=")[2]
    with os.scandir(root) as entries:
        yield from (
            (entry.path, version)
            for entry in entries
            if entry.name.startswith("ticker=") and entry.is_dir()
        )


def _read_partition_files(
    names: Sequence[str], folder: str, version: str
) -> Iterator[pa.Table]:
    """Yield the named columns of each Parquet file in a ticker partition, skipping hidden files as Spark does."""
    ticker = unquote(os.path.basename(folder).removeprefix("ticker="))
    for file_name in os.listdir(folder):
        if file_name.endswith(".parquet") and not file_name.startswith((".", "_")):
            table = pq.ParquetFile(
                pa.BufferReader(Path(folder, file_name).read_bytes())
            ).read(use_threads=False)
            tickers = (
                table[FULL_TICKER]
                if ticker == STAND_IN
                else _constant_array(ticker, len(table))
            )
            columns = [
                tickers if name.lower() == "ticker" else table[name] for name in names
            ]
            yield pa.Table.from_arrays(
                [*columns, _constant_array(version, len(table))], [*names, "version"]
            )


def _constant_array(value: str, length: int) -> pa.Array:
    return pa.repeat(pa.scalar(value, pa.string()), length)


def _with_write_flags(bars: DataFrame) -> DataFrame:
    return bars.withColumns(
        {
            "_starts": TICKER.bar_number() == 1,
            "_fits": is_valid_partition_value(F.col("ticker")),
        }
    )


def _write_and_yield_batches(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Yield the batches without their flag columns, writing each ticker's file once all its rows are buffered."""
    ticker_batches: list[pa.RecordBatch] = []
    for batch in batches:
        offset = 0
        for ticker_start in np.flatnonzero(batch["_starts"]):
            ticker_batches.append(batch[offset:ticker_start])
            _write_ticker_file(ticker_batches, root)
            ticker_batches, offset = [], ticker_start
        ticker_batches.append(batch[offset:])
        yield batch.drop_columns(["_starts", "_fits"])
    _write_ticker_file(ticker_batches, root)


def _write_ticker_file(batches: list[pa.RecordBatch], root: str) -> None:
    """Write one ticker's bars to a hidden temporary file, then rename it atomically.

    The final name is derived from the ticker, so multiple task attempts leave a single complete file.
    """
    if not any(map(len, batches)):
        return
    table = pa.Table.from_batches(batches)
    ticker_index = [name.lower() for name in table.schema.names].index("ticker")
    ticker = table[ticker_index][:1].cast(pa.large_binary())[0].as_py()
    is_valid = table["_fits"][0].as_py()
    output_table = table.remove_column(ticker_index).drop_columns(["_starts", "_fits"])
    if not is_valid:
        output_table = output_table.add_column(
            ticker_index, FULL_TICKER, table[ticker_index]
        )
    folder = Path(
        root,
        partition_folder_name(
            ticker.decode(errors="replace") if is_valid else STAND_IN
        ),
    )
    folder.mkdir(parents=True, exist_ok=True)
    buffer = pa.BufferOutputStream()
    temp_path = folder / f".draft-{uuid.uuid4().hex}"
    # Bars are looked up by ticker and date. Min/max statistics for other columns would only add per-file overhead.
    stats_columns = [
        name
        for name in output_table.schema.names
        if name.lower() in ("date", FULL_TICKER)
    ]
    pq.write_table(
        output_table,
        buffer,
        compression="snappy",
        use_dictionary=False,
        write_statistics=stats_columns,
        store_schema=False,
    )
    temp_path.write_bytes(buffer.getvalue())
    temp_path.replace(
        folder
        / f"part-{hashlib.sha256(repr(ticker).encode()).hexdigest()[:32]}.snappy.parquet"
    )

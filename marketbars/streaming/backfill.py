"""Backfill a streaming job from archived tables."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.sources.inputs import read_parquet_stream
from marketbars.sources.outputs import Outputs
from marketbars.sources.workspace import session_setting

BACKFILL_BATCHES = 3

_BYTES_PER_PARTITION = 32 * 1024 * 1024


def backfill(
    start_query: Callable[..., StreamingQuery],
    *tables: DataFrame,
    outputs: Outputs,
    **options,
) -> None:
    """Replay the tables as streams through ``start_query(*streams, outputs=outputs, **options)`` until caught up.

    Each table is written to a landing folder as is, unsorted, and read in about ``BACKFILL_BATCHES``
    micro-batches. Spark fixes the number of state partitions when a query first starts, so that number is
    derived from the size of the landing files.
    """
    spark = outputs.spark
    streams, sizes = zip(
        *[
            _write_landing_files(table, outputs.path(f"landing/{index}"))
            for index, table in enumerate(tables)
        ]
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(sum(sizes) / _BYTES_PER_PARTITION),
    )
    with session_setting(spark, "spark.sql.shuffle.partitions", num_partitions):
        query = start_query(*streams, outputs=outputs, **options)
    query.awaitTermination()


def _write_landing_files(df: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Write enough files to use all cores in each batch; return a stream over them and their size in bytes."""
    spark = df.sparkSession
    rows_per_file = math.ceil(
        df.count() / (BACKFILL_BATCHES * spark.sparkContext.defaultParallelism)
    )
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    num_files, total_bytes = (
        spark.read.format("binaryFile")
        .load(folder)
        .agg(F.count("*"), F.sum("length"))
        .first()
    )
    return (
        read_parquet_stream(
            spark, folder, df.schema, math.ceil(num_files / BACKFILL_BATCHES)
        ),
        total_bytes,
    )

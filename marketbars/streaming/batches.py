"""Helpers for ``foreachBatch`` queries with idempotent, exactly-once table writes."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.operators.keyed import dedupe_by_key, filter_by_tickers
from marketbars.sources.files import HadoopFolder
from marketbars.sources.outputs import Outputs
from marketbars.sources.table import VersionedTable
from marketbars.sources.workspace import session_setting, short_lived_stages

STATE_PARTITIONS = 32

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class BatchId(NamedTuple):
    """Query ID and batch number. A query that loses its checkpoint gets a new ID and restarts at batch 0."""

    stream: str
    number: int


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, BatchId], None],
    outputs: Outputs,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch.

    ``every`` is a trigger interval such as "1 minute"; without it, the query stops once it has caught up.
    State never expires, so it is kept in RocksDB, off the executor heap.
    """
    checkpoint = HadoopFolder(outputs.spark, outputs.path("checkpoint"))

    def run_batch(batch_df: DataFrame, batch_number: int) -> None:
        with short_lived_stages(outputs.spark):
            process_batch(
                batch_df,
                BatchId(
                    json.loads(checkpoint.read_text("metadata"))["id"], batch_number
                ),
            )

    writer = stream.writeStream.foreachBatch(run_batch).outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with session_setting(outputs.spark, _STATE_STORE_SETTING, _ROCKSDB):
        return writer.option("checkpointLocation", checkpoint.path).start()


def is_batch_committed(table: VersionedTable, batch_id: BatchId) -> bool:
    """Return whether the batch is already committed. After a restart, Spark replays only the last batch."""
    return table.tag("batch_id") == list(batch_id)


def append_idempotent(table: VersionedTable, df: DataFrame, batch_id: BatchId) -> None:
    if not is_batch_committed(table, batch_id):
        table.append(df, batch_id=batch_id)


class UpsertTable:
    """A merge-on-read table that keeps the row of highest ``precedence`` per key, with ties to the latest batch.

    Each batch appends only its own rows, and reads deduplicate them. Superseded rows are removed when
    ``VersionedTable`` compacts its parts. Rows are hash-partitioned on the first key column and sorted by key,
    so a batch reads only the partitions it affects. The partition count is fixed by the table's first write.
    """

    def __init__(
        self,
        table: VersionedTable,
        key: Sequence[str],
        precedence: Callable[[DataFrame], list[Column]] = lambda df: [],
        partitions: int = STATE_PARTITIONS,
    ) -> None:
        self._table = table
        self._key = key
        self._precedence = precedence
        self._partitions = table.tag("partitions") or partitions

    def exists(self) -> bool:
        return self._table.exists()

    def upsert(self, df: DataFrame, batch_id: BatchId) -> None:
        if is_batch_committed(self._table, batch_id):
            # Force evaluation: a stateful query commits its state only if the batch is computed.
            df.write.format("noop").mode("append").save()
            return
        versioned_df = df.withColumns(
            {
                "write": F.lit(self._table.writes()).cast("bigint"),
                "partition": self._partition(),
            }
        )
        layout_options = {
            "layout": ["partition", *self._key],
            "partitions": self._partitions,
        }
        self._table.append(
            versioned_df, self._winners, batch_id=batch_id, **layout_options
        )

    def read(self) -> DataFrame:
        return self._winners(self._table.read()).drop("write", "partition")

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows of every partition that a key in ``keys_df`` hashes to."""
        return self._winners(self._partitions_of(keys_df)).drop("write", "partition")

    def read_tickers(self, tickers_df: DataFrame) -> DataFrame:
        """Return the current bars of the tickers in ``tickers_df``, partitioned by ticker for window functions."""
        df = self._partitions_of(tickers_df).transform(filter_by_tickers(tickers_df))
        return self._winners(df.repartition("ticker")).drop("write", "partition")

    def _partition(self) -> Column:
        return F.pmod(F.hash(self._key[0]), F.lit(self._partitions))

    def _partitions_of(self, keys_df: DataFrame) -> DataFrame:
        partition_ids = keys_df.agg(F.collect_set(self._partition())).first()[0]
        return self._table.read().filter(F.col("partition").isin(partition_ids))

    def _winners(self, df: DataFrame) -> DataFrame:
        return dedupe_by_key(df, self._key, [*self._precedence(df), F.col("write")])

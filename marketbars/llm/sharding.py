"""Partition documents into shards of roughly equal byte size, using a fixed number of virtual slots.

Each document hashes to one of thousands of virtual slots, and a small slot map assigns each slot to a shard.
Rebalancing or changing the shard count updates a few entries of the map, which is published as a new
version; documents in all other slots stay in their shards.

Documents are hashed by text, so exact duplicates share a shard. To handle skew, a slot larger than half a
shard (such as a huge group of duplicates) is marked as split, and its documents are rehashed by ``doc_id``.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.llm.corpus import (
    broadcast_if_small,
    typed_literal,
    create_literal_df,
    unique_column_name,
)
from marketbars.sources.files import literal_path
from marketbars.sources.versions import VersionLog
from marketbars.sources.workspace import stage

VIRTUAL_SLOTS = 4_096
ROWS_PER_CELL = 50_000

_MIN_CELLS = 4_096


def document_bytes() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one byte for the record terminator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


@dataclass(frozen=True)
class SlotMap:
    shards: int
    shard_of_slot: tuple[int, ...]
    split_slots: frozenset[int] = frozenset()

    def virtual_slot(self) -> Column:
        """Compute a row's virtual slot from its ``text`` and ``doc_id`` columns."""
        text_slot = F.pmod(F.xxhash64("text"), F.lit(len(self.shard_of_slot)))
        id_slot = F.pmod(
            F.xxhash64(F.col("doc_id").cast("long")), F.lit(len(self.shard_of_slot))
        )
        return (
            F.when(text_slot.isin(sorted(self.split_slots)), id_slot)
            .otherwise(text_slot)
            .cast("int")
        )

    def shard(self) -> Column:
        return typed_literal(list(self.shard_of_slot), "array<int>")[
            self.virtual_slot()
        ]

    def loads(self, documents: DataFrame) -> list[int]:
        """Return the total bytes per slot. Rows are pre-aggregated map-side, and the result has a fixed size."""
        bytes_by_slot = dict(
            documents.groupBy(self.virtual_slot())
            .agg(F.sum(document_bytes()))
            .collect()
        )
        return [bytes_by_slot.get(slot, 0) for slot in range(len(self.shard_of_slot))]


class SlotMapStore:
    """Versioned slot map storage in a directory. Each version is a ``virtual_slot, shard, split`` table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._versions = VersionLog(spark, path)

    def publish(self, slot_map: SlotMap) -> int:
        """Write the slot map as a new version and return the version number."""
        entries = [
            {
                "virtual_slot": slot,
                "shard": shard,
                "split": slot in slot_map.split_slots,
            }
            for slot, shard in enumerate(slot_map.shard_of_slot)
        ]
        entries_df = create_literal_df(
            self._spark, entries, "virtual_slot int, shard int, split boolean"
        )
        with self._versions.publish(
            entries_df.schema, shards=slot_map.shards
        ) as version:
            entries_df.write.parquet(version.path)
        return version.number

    def load(self, version_number: int | None = None) -> SlotMap:
        """Load the given version of the slot map, or the latest by default."""
        version = next(
            (
                v
                for v in self._versions.newest_first()
                if version_number in (None, v.number)
            ),
            None,
        )
        if version is None:
            raise FileNotFoundError(
                f"No such version of a slot map at {self._versions.path}"
            )
        entries = sorted(
            self._spark.read.schema(version.schema)
            .parquet(literal_path(version.path))
            .collect()
        )
        split_slots = frozenset(entry.virtual_slot for entry in entries if entry.split)
        return SlotMap(
            version.tags["shards"], tuple(entry.shard for entry in entries), split_slots
        )


def plan_slots(
    documents: DataFrame, num_shards: int, virtual_slots: int = VIRTUAL_SLOTS
) -> SlotMap:
    """Build an initial slot map by greedily assigning the largest remaining slot to the least loaded shard.

    Empty slots are assigned round-robin.
    """
    _require_enough_slots(num_shards, virtual_slots)
    round_robin_map = SlotMap(
        num_shards, tuple(slot % num_shards for slot in range(virtual_slots))
    )
    slot_map, slot_loads = _split_oversized_slots(round_robin_map, documents)
    shard_of_slot = list(round_robin_map.shard_of_slot)
    shard_heap = [(0, shard) for shard in range(num_shards)]
    for slot in sorted(
        filter(slot_loads.__getitem__, range(virtual_slots)),
        key=lambda slot: -slot_loads[slot],
    ):
        shard_load, shard_of_slot[slot] = shard_heap[0]
        heapq.heapreplace(
            shard_heap, (shard_load + slot_loads[slot], shard_of_slot[slot])
        )
    return replace(slot_map, shard_of_slot=tuple(shard_of_slot))


def rebalance_slots(
    slot_map: SlotMap,
    documents: DataFrame,
    num_shards: int | None = None,
    tolerance: float = 0.02,
) -> SlotMap:
    """Rebalance a slot map for the current documents and an optional new shard count, limiting data movement.

    Slots move from the most loaded shard to the least loaded until their loads differ by at most ``tolerance``
    times the mean, or no single move reduces the difference.
    """
    num_shards = slot_map.shards if num_shards is None else num_shards
    _require_enough_slots(num_shards, len(slot_map.shard_of_slot))
    slot_map, slot_loads = _split_oversized_slots(
        replace(slot_map, shards=num_shards), documents
    )
    return replace(
        slot_map,
        shard_of_slot=_balance_shard_loads(
            slot_map.shard_of_slot, slot_loads, num_shards, tolerance
        ),
    )


def assign_shards(documents: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the row's zero-based, contiguous position within its shard.

    Rows are ordered by a hash of the ID, which interleaves duplicates and sources. They are numbered within
    small hash buckets (cells) and offset by the row count of earlier cells, so no task processes a whole shard.
    Every row gets a unique position, including duplicate rows and rows with a null text or ID.
    """
    cells_per_shard = math.ceil(
        max(_MIN_CELLS, documents.count() / ROWS_PER_CELL) / slot_map.shards
    )
    cell_col = unique_column_name(documents, "cell")
    offset_col = unique_column_name(documents, "earlier")
    hash_key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    bucketed_df = documents.withColumn(
        cell_col,
        slot_map.shard().cast("long") * cells_per_shard
        + F.pmod(F.hash(hash_key), F.lit(cells_per_shard)),
    )
    shard = F.floor(F.col(cell_col) / cells_per_shard).cast("int")
    running_count = F.sum("count").over(Window.partitionBy(shard).orderBy(cell_col))
    offsets_df = stage(
        bucketed_df.groupBy(cell_col)
        .count()
        .select(cell_col, (running_count - F.col("count")).alias(offset_col)),
        "cells",
    )
    cell_row_number = F.row_number().over(
        Window.partitionBy(cell_col).orderBy(F.xxhash64("doc_id", "text"), "doc_id")
    )
    numbered_df = bucketed_df.withColumns({"shard": shard, "slot": cell_row_number - 1})
    joined_df = numbered_df.join(broadcast_if_small(offsets_df), cell_col)
    return joined_df.withColumn("slot", F.col("slot") + F.col(offset_col)).drop(
        cell_col, offset_col
    )


def write_shards(sharded_documents: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to new ``shard=N`` partitions, with a sorted ``slot`` range per file."""
    sorted_df = sharded_documents.repartitionByRange(
        "shard", "slot"
    ).sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path)


def _require_enough_slots(num_shards: int, virtual_slots: int) -> None:
    if not 1 <= num_shards <= virtual_slots:
        raise ValueError(
            f"{virtual_slots} virtual slots cannot make {num_shards} shards"
        )


def _split_oversized_slots(
    slot_map: SlotMap, documents: DataFrame
) -> tuple[SlotMap, list[int]]:
    slot_loads = slot_map.loads(documents)
    split_threshold = sum(slot_loads) / slot_map.shards / 2
    oversized_slots = {
        slot for slot, load in enumerate(slot_loads) if load > split_threshold
    }
    if oversized_slots <= slot_map.split_slots:
        return slot_map, slot_loads
    slot_map = replace(slot_map, split_slots=slot_map.split_slots | oversized_slots)
    return slot_map, slot_map.loads(documents)


def _balance_shard_loads(
    shard_of_slot: Sequence[int],
    slot_loads: Sequence[int],
    num_shards: int,
    tolerance: float,
) -> tuple[int, ...]:
    assignments = list(shard_of_slot)
    slots_by_shard: list[set[int]] = [set() for _ in range(num_shards)]
    shard_loads = [0] * num_shards

    def assign_slot(slot: int, shard: int) -> None:
        assignments[slot] = shard
        slots_by_shard[shard].add(slot)
        shard_loads[shard] += slot_loads[slot]

    for slot in sorted(
        range(len(slot_loads)),
        key=lambda slot: (assignments[slot] >= num_shards, -slot_loads[slot]),
    ):
        if assignments[slot] < num_shards:
            assign_slot(slot, assignments[slot])
        else:
            assign_slot(
                slot,
                (
                    shard_loads.index(min(shard_loads))
                    if slot_loads[slot]
                    else slot % num_shards
                ),
            )
    max_imbalance = tolerance * sum(slot_loads) / num_shards
    while (imbalance := max(shard_loads) - min(shard_loads)) > max_imbalance:
        source_shard, target_shard = shard_loads.index(
            max(shard_loads)
        ), shard_loads.index(min(shard_loads))
        excess_load = min(
            imbalance / 2, shard_loads[source_shard] - sum(shard_loads) / num_shards
        )
        candidates = [
            (abs(slot_loads[slot] - excess_load), slot)
            for slot in slots_by_shard[source_shard]
            if 0 < slot_loads[slot] < imbalance
        ]
        if not candidates:
            break
        _, slot = min(candidates)
        slots_by_shard[source_shard].remove(slot)
        shard_loads[source_shard] -= slot_loads[slot]
        assign_slot(slot, target_shard)
    return tuple(assignments)

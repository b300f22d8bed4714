"""Delta-encode highly similar sets as families: one pivot set plus each member's difference from it.

Only pivots are intersected in full. A member's overlaps are derived from its pivot's by counting the few
shingles in which the two differ, as in Wang et al., "Leveraging Set Relations in Exact Set Similarity
Join" (VLDB 2017). The grouping affects only performance, never which links are found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketbars.llm.corpus import broadcast_if_small, get_shuffle_partitions
from marketbars.llm.words import offsets_to_segment_ids

MAX_FAMILY_SETS = 512
MAX_FAMILY_SHINGLES = 1_000_000

_MATRIX_COLUMNS = 4_096
_FAMILY_SCHEMA = (
    "family bigint, core bigint, pivot array<bigint>, ids array<bigint>, sizes array<bigint>, copies array<bigint>,"
    " differences array<array<bigint>>"
)


class _ShingleSet(NamedTuple):
    leader: int
    core: int | None
    doc_id: int
    copies: int
    signature: np.ndarray
    shingles: np.ndarray


class _Family:
    """A pivot set with a signed delta per member: +1 for each added shingle, -1 for each missing one."""

    def __init__(self, row: pa.StructScalar) -> None:
        self.pivot, self.ids, self.sizes, self.copies = (
            row[name].values.to_numpy() for name in ("pivot", "ids", "sizes", "copies")
        )
        differences = row["differences"].values
        self.changed = differences.flatten().to_numpy()
        self._members = offsets_to_segment_ids(differences.offsets.to_numpy())
        self._signs = np.where(_isin_sorted(self.pivot, self.changed), -1, 1)

    def gains(self, shingles: np.ndarray) -> np.ndarray:
        """Return each member's overlap with the sorted ``shingles``, minus the pivot's overlap."""
        return np.bincount(
            self._members,
            self._signs * _isin_sorted(shingles, self.changed),
            len(self.ids),
        )

    def signs_at(self, shingles: np.ndarray) -> np.ndarray:
        """Return the signed deltas as a matrix with a row per member and a column for each of the sorted ``shingles``."""
        is_present = _isin_sorted(shingles, self.changed)
        matrix = np.zeros((len(self.ids), len(shingles)), np.float32)
        matrix[
            self._members[is_present],
            np.searchsorted(shingles, self.changed[is_present]),
        ] = self._signs[is_present]
        return matrix


def build_families(
    shingle_sets: DataFrame, family_sets: int = MAX_FAMILY_SETS
) -> DataFrame:
    """Group similar sets with the same ``leader`` and ``core`` into families, returning one row per family.

    Sets are range-partitioned by ``leader, core, doc_id``, so a very large group is split into many families.
    """
    sort_keys = "leader", "core", "doc_id"
    sorted_df = (
        shingle_sets.select(*_ShingleSet._fields)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    schema = to_arrow_schema(StructType.fromDDL(_FAMILY_SCHEMA))
    return sorted_df.mapInArrow(
        partial(_build_family_batches, family_sets=family_sets, schema=schema),
        _FAMILY_SCHEMA,
    )


def compare_families(
    families: DataFrame, pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find links within each non-core family and between each ``family, partner`` candidate in ``pairs``.

    Instead of emitting pairs, each comparison returns ``doc_id, n_links, lowest`` per linked set: the number of
    documents it links to and the minimum ID in its connected component, both local to that comparison.
    """
    packed_df = families.select("family", F.struct("*").alias("one"))
    self_pairs_df = packed_df.where(
        F.isnull("one.core") & (F.size("one.ids") > 1)
    ).select("one", F.col("one").alias("other"))
    candidate_ids_df = pairs.select(
        F.explode(F.array("family", "partner")).alias("family")
    )
    candidates_df = packed_df.join(
        broadcast_if_small(candidate_ids_df), "family", "left_semi"
    )
    repartitioned_df = pairs.repartition(
        get_shuffle_partitions(pairs), "family", "partner"
    )
    cross_pairs_df = (
        repartitioned_df.join(candidates_df, "family")
        .join(candidates_df.toDF("partner", "other"), "partner")
        .select("one", "other")
    )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            links = np.hstack(
                [
                    _compute_links(_Family(left), _Family(right), threshold)
                    for left, right in zip(*batch.columns)
                ]
            )
            yield pa.record_batch(
                list(links[:, links[1] > 0]), ["doc_id", "n_links", "lowest"]
            )

    return self_pairs_df.union(cross_pairs_df).mapInArrow(
        compare_batches, "doc_id bigint, n_links bigint, lowest bigint"
    )


def _build_family_batches(
    batches: Iterator[pa.RecordBatch], family_sets: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def to_values(column: pa.Array) -> Iterable:
        return (
            column.to_numpy(False)
            if pa.types.is_nested(column.type)
            else column.to_pylist()
        )

    shingle_sets = (
        member
        for batch in batches
        for member in map(_ShingleSet, *map(to_values, batch.columns))
    )
    rows, buffered_shingles = [], 0
    for chunk in _chunk_sets(shingle_sets, family_sets):
        rows += _split_by_similarity(chunk)
        buffered_shingles += sum(len(member.shingles) for member in chunk)
        if buffered_shingles >= MAX_FAMILY_SHINGLES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_shingles = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def _chunk_sets(
    shingle_sets: Iterable[_ShingleSet], family_sets: int
) -> Iterator[list[_ShingleSet]]:
    chunk, buffered_shingles = [], 0
    for member in shingle_sets:
        is_full = len(chunk) == family_sets or buffered_shingles >= MAX_FAMILY_SHINGLES
        if chunk and (
            is_full or (member.leader, member.core) != (chunk[0].leader, chunk[0].core)
        ):
            yield chunk
            chunk, buffered_shingles = [], 0
        chunk.append(member)
        buffered_shingles += len(member.shingles)
    if chunk:
        yield chunk


def _split_by_similarity(shingle_sets: list[_ShingleSet]) -> Iterator[dict]:
    """Cluster greedily: the first unassigned set is the pivot for all sets matching at least half of its MinHashes."""
    signatures = np.stack([member.signature for member in shingle_sets])
    unassigned = np.arange(len(shingle_sets))
    while len(unassigned):
        is_similar = (signatures[unassigned] == signatures[unassigned[0]]).mean(
            axis=1
        ) >= 0.5
        pivot, members = shingle_sets[unassigned[0]], [
            shingle_sets[index] for index in unassigned[is_similar]
        ]
        unassigned = unassigned[~is_similar]
        yield {
            "family": pivot.doc_id,
            "core": pivot.core,
            "pivot": pivot.shingles,
            "ids": [member.doc_id for member in members],
            "sizes": [len(member.shingles) for member in members],
            "copies": [member.copies for member in members],
            "differences": [
                np.setxor1d(member.shingles, pivot.shingles, assume_unique=True)
                for member in members
            ],
        }


def _compute_links(left: _Family, right: _Family, threshold: Fraction) -> np.ndarray:
    """Return a three-row array of set IDs, linked document counts, and the minimum ID connected to each set."""
    overlaps = _pairwise_overlaps(left, right)
    adjacency = (
        overlaps * threshold.denominator
        >= (left.sizes[:, None] + right.sizes - overlaps) * threshold.numerator
    )
    left_labels, right_labels = _propagate_min_labels(adjacency, left.ids, right.ids)
    if left.ids[0] == right.ids[0]:
        return np.array([left.ids, adjacency @ left.copies - left.copies, left_labels])
    return np.hstack(
        [
            [left.ids, adjacency @ right.copies, left_labels],
            [right.ids, left.copies @ adjacency, right_labels],
        ]
    )


def _pairwise_overlaps(left: _Family, right: _Family) -> np.ndarray:
    """Compute the intersection size of every left member with every right member.

    For pivots P, Q and deltas d, e: (P + d) @ (Q + e) = P @ Q + d @ Q + P @ e + d @ e.
    """
    pivot_overlaps = np.count_nonzero(
        _isin_sorted(left.pivot, right.pivot)
    ) + right.gains(left.pivot)
    overlaps = (pivot_overlaps + left.gains(right.pivot)[:, None]).astype(np.int64)
    changed_in_both = np.intersect1d(left.changed, right.changed)
    for start in range(0, len(changed_in_both), _MATRIX_COLUMNS):
        columns = changed_in_both[start : start + _MATRIX_COLUMNS]
        overlaps += (left.signs_at(columns) @ right.signs_at(columns).T).astype(
            np.int64
        )
    return overlaps


def _propagate_min_labels(
    adjacency: np.ndarray, row_labels: np.ndarray, col_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    while True:
        col_labels = np.minimum(
            col_labels, np.where(adjacency, row_labels[:, None], col_labels).min(axis=0)
        )
        new_row_labels = np.minimum(
            row_labels, np.where(adjacency, col_labels, row_labels[:, None]).min(axis=1)
        )
        if np.array_equal(new_row_labels, row_labels):
            return row_labels, col_labels
        row_labels = new_row_labels


def _isin_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    return (
        sorted_array.take(np.searchsorted(sorted_array, values), mode="clip") == values
    )

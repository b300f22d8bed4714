"""Build shingle sets, and count shared shingles to prune documents that cannot have a match."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.corpus import get_shuffle_partitions
from marketbars.llm.words import (
    WHITESPACE,
    TextBatch,
    to_list_array,
    counts_to_offsets,
    count_per_segment,
    chunk_batches,
    is_duplicated,
    run_offsets,
    permute_hashes,
)

SIGNATURE_LENGTH = 32
TEXT_BYTES_PER_BUCKET = 16 * 1024 * 1024

_COUNTS_SCHEMA = "doc_id bigint, n_shingles bigint, n_shared bigint"
_POSTINGS_SCHEMA = f"bucket int, lone array<int>, steps array<bigint>, repeated array<int>, tallies array<struct<{_COUNTS_SCHEMA}>>"
_SHINGLE_SET_SCHEMA = (
    "doc_id bigint, digest binary, signature array<bigint>, shingles array<bigint>"
)


def count_shared_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``doc_id, n_shingles, n_shared``: each set's size and an upper bound on its shingles found in other sets.

    This is the only full-corpus shuffle, so the data is packed: each shingle is a 32-bit key in an array per
    hash bucket. Colliding keys are counted as shared, which can add work but never loses a link.
    Each chunk of a task's input emits a shingle only once, regardless of how many of its texts contain it.
    """
    num_partitions = get_shuffle_partitions(texts)
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    buckets = num_partitions * max(
        1, round(text_bytes / num_partitions / TEXT_BYTES_PER_BUCKET)
    )
    # Sort so that a retried task produces the same chunks, since some buckets may have read the first attempt's output.
    sorted_df = texts.sortWithinPartitions("doc_id")
    postings_df = sorted_df.mapInArrow(
        partial(_build_postings, shingle_words=shingle_words, buckets=buckets),
        _POSTINGS_SCHEMA,
    )
    partial_counts_df = (
        postings_df.repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_count_shared_in_bucket, _COUNTS_SCHEMA)
    )
    return partial_counts_df.groupBy("doc_id").agg(
        F.sum("n_shingles").alias("n_shingles"), F.sum("n_shared").alias("n_shared")
    )


def build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``doc_id, digest, signature, shingles``: each text's sorted shingle set, its hash and its MinHash signature.

    Every text must contain at least one word.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            shingles, offsets = _distinct_shingles(chunk["text"], shingle_words)
            digests = [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets)
            ]
            permuted_hashes = (
                permute_hashes(shingles.view(np.uint64), seed).view(np.int64)
                for seed in range(SIGNATURE_LENGTH)
            )
            min_hashes = np.column_stack(
                [
                    np.minimum.reduceat(hashes, offsets[:-1])
                    for hashes in permuted_hashes
                ]
            )
            signatures = to_list_array(
                min_hashes.ravel(), np.arange(len(offsets)) * SIGNATURE_LENGTH
            )
            columns = [
                chunk["doc_id"],
                digests,
                signatures,
                to_list_array(shingles, offsets),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "digest", "signature", "shingles"]
            )

    return texts.mapInArrow(shingle_batches, _SHINGLE_SET_SCHEMA)


def _distinct_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = (
        TextBatch.of(texts)
        .ascii_lower()
        .split(WHITESPACE)
        .windows(shingle_words, whole_if_shorter=True)
    )
    hashes = hashes.view(np.int64)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], counts_to_offsets(
        count_per_segment(is_first[:-1], offsets)
    )


def _build_postings(
    batches: Iterator[pa.RecordBatch], shingle_words: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per chunk and bucket, distributing the chunk's per-document counts (``tallies``) across its rows.

    Shingles repeated within a chunk are counted as shared here. Singletons (``lone``) also need their document
    IDs, which are delta-encoded in ``steps``; the deltas are mostly 0, so they compress very well.
    """
    for chunk in chunk_batches(batches):
        shingles, offsets = _distinct_shingles(chunk["text"], shingle_words)
        is_shared = is_duplicated(shingles)
        singletons = shingles[~is_shared]
        repeated = np.unique(shingles[is_shared].view(np.uint64))
        singleton_buckets, repeated_buckets = _assign_buckets(
            singletons, buckets
        ), _assign_buckets(repeated, buckets)
        sort_order = np.argsort(singleton_buckets, kind="stable")
        used_buckets = (
            np.union1d(singleton_buckets, repeated_buckets)
            if len(shingles)
            else np.zeros(1, singleton_buckets.dtype)
        )
        row_offsets, repeated_offsets = (
            _bucket_offsets(bucket_ids, used_buckets)
            for bucket_ids in (singleton_buckets[sort_order], repeated_buckets)
        )
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), np.diff(offsets))[~is_shared][
            sort_order
        ]
        prev_doc_ids = np.concatenate([[0], doc_ids])
        prev_doc_ids[row_offsets] = 0
        doc_counts = pa.StructArray.from_arrays(
            [chunk["doc_id"], np.diff(offsets), count_per_segment(is_shared, offsets)],
            ["doc_id", "n_shingles", "n_shared"],
        )
        yield pa.record_batch(
            {
                "bucket": used_buckets.astype(np.int32),
                "lone": to_list_array(
                    singletons[sort_order].astype(np.int32), row_offsets
                ),
                "steps": to_list_array(doc_ids - prev_doc_ids[:-1], row_offsets),
                "repeated": to_list_array(repeated.astype(np.int32), repeated_offsets),
                "tallies": to_list_array(
                    doc_counts,
                    np.arange(len(row_offsets)) * len(doc_counts) // len(used_buckets),
                ),
            }
        )


def _assign_buckets(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """Map hashes to buckets by their upper 32 bits, preserving unsigned order. The lower 32 bits serve as the key."""
    shift = np.uint64(32)
    return ((shingles.view(np.uint64) >> shift) * np.uint64(buckets) >> shift).astype(
        np.min_scalar_type(buckets)
    )


def _bucket_offsets(sorted_buckets: np.ndarray, used_buckets: np.ndarray) -> np.ndarray:
    return np.append(np.searchsorted(sorted_buckets, used_buckets), len(sorted_buckets))


def _count_shared_in_bucket(postings: pa.Table) -> pa.Table:
    """Return the map-side counts, plus an ``n_shared`` increment for each singleton that also occurs in another chunk."""
    singletons, repeated = (
        pc.list_flatten(postings[name]).to_numpy() for name in ("lone", "repeated")
    )
    is_shared = is_duplicated(np.concatenate([singletons, repeated]))[: len(singletons)]
    row_offsets = counts_to_offsets(pc.list_value_length(postings["steps"]).to_numpy())
    delta_cumsum = counts_to_offsets(pc.list_flatten(postings["steps"]).to_numpy())
    shared_doc_ids = delta_cumsum[1:][is_shared] - np.repeat(
        delta_cumsum[row_offsets[:-1]], count_per_segment(is_shared, row_offsets)
    )
    map_side_counts = pa.Table.from_struct_array(
        pc.list_flatten(postings["tallies"].combine_chunks())
    )
    ones = np.ones(len(shared_doc_ids), np.int64)
    return pa.concat_tables(
        [
            map_side_counts,
            pa.table(
                [shared_doc_ids, np.zeros_like(ones), ones],
                schema=map_side_counts.schema,
            ),
        ]
    )

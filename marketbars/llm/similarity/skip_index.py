"""Generate candidate family pairs from a prefix-filter inverted index, probed with block skipping.

Shingles are ordered by family frequency, rarest first. The overlap of two sets is bounded by the suffix
starting at their first common shingle, so an entry's position determines its *reach*: the maximum size
of a set it can still match. Each posting list is split into blocks of equal set size, each ordered by
position. A probe stops at the first block whose set size exceeds its reach, and skips the rest of a block
at the first entry whose reach is below the probe's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby, pairwise, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.lookups import lookup_join
from marketbars.sources.workspace import stage

MAX_LIST_ENTRIES = 256

_MAX_BUFFERED_PAIRS = 200_000


class _IndexEntry(NamedTuple):
    size: int
    reach: int
    family: int
    core: int


def find_candidate_pairs(
    families: DataFrame, threshold: Fraction, max_list_entries: int = MAX_LIST_ENTRIES
) -> DataFrame:
    """Return distinct ``family, partner`` pairs that have different cores and may contain similar members.

    Posting lists longer than ``max_list_entries`` are hashed into buckets, and each bucket pair is probed separately.
    A list's largest core gets dedicated buckets that are never paired with each other, so its cost is only linear.
    """
    entries = stage(_build_prefix_entries(families, threshold), "prefixes")
    list_lengths = (
        entries.groupBy("shingle", "core")
        .count()
        .groupBy("shingle")
        .agg(
            F.sum("count").alias("length"),
            F.max(F.struct("count", "core")).alias("largest"),
        )
    )
    multi_core_lists = stage(
        list_lengths.filter(F.col("length") > F.col("largest.count")), "list-lengths"
    )
    n_shared_buckets = F.ceil(
        (F.col("length") - F.col("largest.count")) / max_list_entries
    )
    n_core_buckets = F.floor(F.col("largest.count") / max_list_entries)
    in_core_bucket = (F.col("core") == F.col("largest.core")) & (n_core_buckets > 0)
    family_hash = F.xxhash64("family")
    bucket = F.when(
        in_core_bucket, n_shared_buckets + F.pmod(family_hash, n_core_buckets)
    ).otherwise(F.pmod(family_hash, n_shared_buckets))
    paired_buckets = F.sequence(
        F.lit(0),
        F.when(in_core_bucket, n_shared_buckets).otherwise(
            n_shared_buckets + n_core_buckets
        )
        - 1,
    )
    bucketed = lookup_join(
        entries, multi_core_lists, ["shingle"], ["family"]
    ).withColumns({"own": bucket, "met": F.explode(paired_buckets)})
    # Group by a derived key, or Spark would reuse the join's partitioning by shingle and keep a list's buckets together.
    bucket_pair_key = F.xxhash64(
        "shingle", F.least("own", "met"), F.greatest("own", "met")
    )
    posting_lists = bucketed.groupBy(bucket_pair_key).agg(
        F.collect_list(F.struct(*_IndexEntry._fields)).alias("entries")
    )
    return (
        posting_lists.select("entries")
        .mapInArrow(_probe_posting_lists, "family bigint, partner bigint")
        .distinct()
    )


def _build_prefix_entries(families: DataFrame, threshold: Fraction) -> DataFrame:
    """Index each family as the union of its members with the smallest member's size, which never underestimates reach."""
    family_shingles = families.select(
        "family",
        F.coalesce("core", "family").alias("core"),
        F.array_min("sizes").alias("size"),
        F.array_max("sizes").alias("largest"),
        F.explode(F.array_union("pivot", F.flatten("differences"))).alias("shingle"),
    )
    shared_shingles = stage(
        family_shingles.groupBy("shingle").count().filter(F.col("count") > 1),
        "shingle-counts",
    )
    most_frequent_first = F.sort_array(
        F.collect_list(F.struct("count", "shingle")), asc=False
    )["shingle"]
    with_counts = lookup_join(family_shingles, shared_shingles, ["shingle"], ["family"])
    sorted_shingles = with_counts.groupBy(*family_shingles.columns[:-1]).agg(
        most_frequent_first.alias("shingles")
    )
    with_positions = sorted_shingles.select(
        "*", F.posexplode("shingles").alias("following", "shingle")
    )
    max_overlap = F.least(F.col("following") + 1, F.col("largest"))
    reach = F.floor(
        max_overlap
        * (threshold.numerator + threshold.denominator)
        / threshold.numerator
    ) - F.col("size")
    in_prefix = (
        F.col("reach") * threshold.denominator >= F.col("size") * threshold.numerator
    )
    return with_positions.select(
        "shingle", "size", reach.alias("reach"), "family", "core"
    ).filter(in_prefix)


def _probe_posting_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs: set[tuple[int, int]] = set()
    for batch in batches:
        posting_lists = batch["entries"]
        fields = [
            posting_lists.values.field(name).to_numpy() for name in _IndexEntry._fields
        ]
        for start, end in pairwise(posting_lists.offsets.to_pylist()):
            pairs.update(
                _probe_entries(
                    map(_IndexEntry, *[field[start:end].tolist() for field in fields])
                )
            )
            if len(pairs) >= _MAX_BUFFERED_PAIRS:
                yield pa.record_batch(list(zip(*pairs)), ["family", "partner"])
                pairs.clear()
    if pairs:
        yield pa.record_batch(list(zip(*pairs)), ["family", "partner"])


def _probe_entries(entries: Iterator[_IndexEntry]) -> Iterator[tuple[int, int]]:
    """Yield candidate pairs by probing entries in ascending set size against the blocks of earlier entries."""
    blocks: list[list[_IndexEntry]] = []
    sorted_entries = sorted(entries, key=lambda entry: (entry.size, -entry.reach))
    for size, probes in groupby(sorted_entries, key=lambda entry: entry.size):
        blocks = [block for block in blocks if block[0].reach >= size] + [[]]
        for probe in probes:
            for block in takewhile(
                lambda block: block and block[0].size <= probe.reach, blocks
            ):
                for entry in takewhile(lambda entry: entry.reach >= size, block):
                    if entry.core != probe.core:
                        yield min(entry.family, probe.family), max(
                            entry.family, probe.family
                        )
            blocks[-1].append(probe)

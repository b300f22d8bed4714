"""Skew-resistant joins between a large DataFrame and a lookup table."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.corpus import (
    typed_literal,
    can_broadcast,
    get_shuffle_partitions,
    unique_column_name,
)

MAX_BLOOM_FILTER_WORDS = 2**20

_BUCKETS_PER_PARTITION = 16
_BLOOM_BITS_PER_VALUE = 3


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``df`` to ``lookup_df``, which should be cheap to read and have few rows per key.

    The lookup table is broadcast if its measured size allows. Otherwise the join is salted: a first pass counts
    the rows of ``df`` in a fixed number of hash buckets of the join key. Buckets larger than the average partition
    are split across several tasks by a hash of the ``salt_by`` columns, and their lookup rows are replicated for
    each salt value. Null keys never match.
    """
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    salt_col = unique_column_name(df, unique_column_name(lookup_df, "salt"))
    salt_count = _salt_count_for_key(df, keys)
    salted = df.withColumn(salt_col, F.pmod(F.hash(*salt_by), salt_count))
    replicated = lookup_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)


def bloom_prefilter(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Keep all rows whose key is in ``lookup_df``, plus some false positives, without shuffling ``df``.

    The lookup keys are broadcast as a blocked Bloom filter of at most ``MAX_BLOOM_FILTER_WORDS`` 64-bit words,
    regardless of table size. The false positive rate is about 3% at 7 keys per word and 50% at 35.
    """
    key_hash = F.xxhash64(F.col(key).cast(df.schema[key].dataType))
    word_col = unique_column_name(df, "filter_word")
    bits_col = unique_column_name(df, "filter_bits")
    word_index = F.pmod(key_hash, F.lit(MAX_BLOOM_FILTER_WORDS))
    bit_positions = [
        F.shiftright(key_hash, 58 - 6 * i).bitwiseAND(63)
        for i in range(_BLOOM_BITS_PER_VALUE)
    ]
    bit_masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
        for position in bit_positions
    ]
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_filter = lookup_df.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(key_mask).alias(bits_col)
    )
    might_contain = (word_index == F.col(word_col)) & (
        F.col(bits_col).bitwiseAND(key_mask) == key_mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain).drop(word_col, bits_col)


def _salt_count_for_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the salt count for a key's hash bucket. Keys are cast to the types in ``df`` so both sides hash alike."""
    num_partitions = get_shuffle_partitions(df)
    num_buckets = num_partitions * _BUCKETS_PER_PARTITION
    bucket = F.pmod(
        F.xxhash64(*[F.col(key).cast(df.schema[key].dataType) for key in keys]),
        F.lit(num_buckets),
    )
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    rows_per_partition = max(1, sum(bucket_counts.values()) / num_partitions)
    return typed_literal(
        [
            math.ceil(bucket_counts.get(i, 1) / rows_per_partition)
            for i in range(num_buckets)
        ],
        "array<int>",
    )[bucket]

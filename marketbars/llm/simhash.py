"""Weighted shingles, SimHash fingerprints, and multi-index join keys for Hamming radius search.

A shingle is packed into a 64-bit integer: the hash in the upper 60 bits and the weight in the lower 4. The
weight increases with the shingle's character length, a proxy for rarity that needs no pass over the corpus.
"""

from __future__ import annotations

import operator
from functools import reduce
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketbars.llm.corpus import typed_literal

FINGERPRINT_BITS = 60

_WEIGHT_BITS = 4
_MAX_WEIGHT = 2**_WEIGHT_BITS - 1
_CHARACTERS_PER_WEIGHT = 2
_LANE_BITS = 20
_LANE_OFFSETS = range(0, FINGERPRINT_BITS, _LANE_BITS)
MAX_SHINGLES = 2**_LANE_BITS // _MAX_WEIGHT


def tokenize(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens, ignoring punctuation and whitespace."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def shingle_at(words: Column, position: Column, shingle_words: int) -> Column:
    """Return the weighted shingle that starts at the zero-based ``position``."""
    tokens = [F.get(words, position + offset) for offset in range(shingle_words)]
    char_count = reduce(operator.add, map(F.length, tokens))
    weight = F.least(F.ceil(char_count / _CHARACTERS_PER_WEIGHT), F.lit(_MAX_WEIGHT))
    return F.shiftleft(F.xxhash64(*tokens), _WEIGHT_BITS).bitwiseOR(weight)


def total_weight(shingles: Column) -> Column:
    return F.aggregate(
        shingles,
        F.lit(0).cast("long"),
        lambda acc, shingle: acc + shingle.bitwiseAND(_MAX_WEIGHT),
    )


def weighted_jaccard(left: Column, right: Column) -> Column:
    """Return the weighted Jaccard similarity of two shingle arrays: intersection weight divided by union weight."""
    return total_weight(F.array_intersect(left, right)) / total_weight(
        F.array_union(left, right)
    )


def simhash(shingles: Column, weight_sum: Column) -> Column:
    """Compute the SimHash fingerprint by a weighted majority vote on each bit of the shingle hashes.

    A bit is set if the shingles that have it account for more than half of ``weight_sum``, their total weight.
    Each accumulator packs the counters for three bits into 20-bit lanes, which support up to ``MAX_SHINGLES``
    shingles without overflow.
    """
    zero = F.lit(0).cast("long")
    lane_mask = sum(1 << offset for offset in _LANE_OFFSETS)

    def to_majority_bits(acc: Column) -> Column:
        lanes = {
            offset: F.shiftright(acc, offset).bitwiseAND(2**_LANE_BITS - 1)
            for offset in _LANE_OFFSETS
        }
        return reduce(
            operator.add,
            [
                F.shiftleft((votes * 2 > weight_sum).cast("long"), offset)
                for offset, votes in lanes.items()
            ],
        )

    def compute_lane_bits(bit: Column) -> Column:
        def add_votes(acc: Column, shingle: Column) -> Column:
            lane_bits = F.call_function("shiftrightunsigned", shingle, bit).bitwiseAND(
                lane_mask
            )
            return acc + lane_bits * shingle.bitwiseAND(_MAX_WEIGHT)

        return F.aggregate(shingles, zero, add_votes, to_majority_bits)

    bit_positions_desc = F.sequence(
        F.lit(_WEIGHT_BITS + _LANE_BITS - 1), F.lit(_WEIGHT_BITS)
    )
    return F.aggregate(
        bit_positions_desc,
        zero,
        lambda acc, bit: F.shiftleft(acc, 1) + compute_lane_bits(bit),
    )


def hamming_distance(left: Column, right: Column) -> Column:
    return F.bit_count(left.bitwiseXOR(right))


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012).

    Two fingerprints within ``radius`` differ in at most ``radius // num_blocks`` bits of at least one block.
    One side of the join emits every key within that distance of its blocks and the other only its exact block
    keys, so an equi-join on the keys finds every pair within the radius.
    """

    def __init__(self, radius: int, num_blocks: int) -> None:
        if num_blocks < 2 or FINGERPRINT_BITS % num_blocks or radius < 0:
            raise ValueError(
                f"{num_blocks} blocks and a radius of {radius} do not fit a fingerprint of {FINGERPRINT_BITS} bits"
            )
        self._radius = radius
        self._blocks = range(num_blocks)
        self._width = FINGERPRINT_BITS // num_blocks
        self._block_radius = radius // num_blocks

    def keys(self, fingerprint: Column) -> Column:
        """Return one join key per block: the block's bits, prefixed with the block index."""
        return F.array(
            *[
                self._block(fingerprint, block) + (block << self._width)
                for block in self._blocks
            ]
        )

    def neighbour_keys(self, fingerprint: Column) -> Column:
        bit_flips = [
            bits
            for count in range(self._block_radius + 1)
            for bits in combinations(range(self._width), count)
        ]
        masks = typed_literal(
            [sum(1 << bit for bit in bits) for bits in bit_flips], "array<bigint>"
        )
        neighbours = F.transform(
            self.keys(fingerprint),
            lambda key: F.transform(masks, lambda m: key.bitwiseXOR(m)),
        )
        return F.flatten(neighbours)

    def is_match(self, left: Column, right: Column, key: Column) -> Column:
        """Check whether two fingerprints joined on ``key`` are within the radius.

        Only the key of the first matching block passes, which deduplicates pairs that join on several keys.
        """
        diff_bits = left.bitwiseXOR(right)
        matching_blocks = [
            F.when(
                F.bit_count(self._block(diff_bits, block)) <= self._block_radius, block
            )
            for block in self._blocks
        ]
        return (F.bit_count(diff_bits) <= self._radius) & (
            F.coalesce(*matching_blocks) == F.shiftright(key, self._width)
        )

    def _block(self, bits: Column, block: int) -> Column:
        return F.shiftright(bits, block * self._width).bitwiseAND(2**self._width - 1)

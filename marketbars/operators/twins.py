"""Find tickers with near-duplicate or near-opposite returns using locality-sensitive hashing (LSH).

Random hyperplanes (Charikar, 2002) hash each return vector to sign bits; two vectors at an angle
theta match on a bit with probability 1 - theta/pi. Tickers that match on all bits of a band, or on
none, share a bucket. To avoid an all-pairs comparison, a ticker is only compared with blocks that
contain a ticker with a shared bucket and a similar sketch. Each tile (pair of blocks) computes exact
cosine similarities, so false negatives are possible but false positives are not.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.matrices import SPAN_DAYS, Block, cosines
from marketbars.operators.indicators import daily_returns
from marketbars.operators.keyed import salted_join
from marketbars.operators.tiles import block_of_ticker, compare_tiles, pack_returns
from marketbars.settings import MIN_OBSERVATIONS
from marketbars.sources.workspace import stage

NEAR_DUPLICATE_SIMILARITY = 0.9
TICKERS_PER_BLOCK = 512

_FALSE_NEGATIVE_RATE = 0.001
_SKETCH_WORDS = 4
_SKETCH_BITS = 64 * _SKETCH_WORDS
_SEED = 7


@dataclass(frozen=True)
class LshParams:
    """LSH parameters: number of bands, bits per band and maximum Hamming distance between candidate sketches."""

    bands: int
    bits: int
    sketch_distance: int

    @classmethod
    def for_market(cls, num_tickers: int, min_similarity: float) -> LshParams:
        """Derive the parameters from the ticker count and the similarity threshold.

        Bits per band grow with the ticker count to keep buckets small. The number of bands is chosen so
        that a pair exactly at the threshold is missed with probability ``_FALSE_NEGATIVE_RATE``, and the
        sketch distance limit is five standard deviations above such a pair's expected distance.
        """
        mismatch_prob = math.acos(min_similarity) / math.pi
        bits = max(8, math.ceil(math.log2(num_tickers + 1)) + 2)
        bands = math.ceil(
            math.log(_FALSE_NEGATIVE_RATE) / math.log1p(-((1 - mismatch_prob) ** bits))
        )
        expected_distance = _SKETCH_BITS * mismatch_prob
        return cls(
            bands,
            bits,
            math.ceil(
                expected_distance
                + 5 * math.sqrt(expected_distance * (1 - mismatch_prob))
            ),
        )


def twin_tickers(
    bars: DataFrame,
    min_similarity: float = NEAR_DUPLICATE_SIMILARITY,
    block_tickers: int = TICKERS_PER_BLOCK,
) -> DataFrame:
    """Return ticker pairs whose return vectors have an absolute cosine similarity of at least ``min_similarity``."""
    if not 0 < min_similarity < 1:
        raise ValueError("min_similarity must lie between 0 and 1")
    series = stage(_get_eligible_series(bars), "return-series")
    num_tickers = series.select("ticker").distinct().count()
    num_blocks = max(
        math.ceil(num_tickers / block_tickers),
        bars.sparkSession.sparkContext.defaultParallelism,
    )
    blocked_series = series.withColumn("block", block_of_ticker(F.lit(num_blocks)))
    lsh_params = LshParams.for_market(num_tickers, min_similarity)
    candidates = _find_candidate_blocks(
        stage(_compute_signatures(blocked_series, lsh_params), "signatures"), lsh_params
    )

    def filter_similar_pairs(tile: pa.Table) -> pa.Table:
        is_similar = pc.greater_equal(pc.abs(tile["similarity"]), min_similarity)
        return tile.filter(
            pc.and_(is_similar, pc.not_equal(tile["ticker_a"], tile["ticker_b"]))
        )

    return compare_tiles(
        blocked_series.join(candidates, "ticker"),
        lambda *blocks: {"similarity": cosines(*blocks)},
        filter_similar_pairs,
        "similarity double",
    )


def _get_eligible_series(bars: DataFrame) -> DataFrame:
    """Return packed returns for tickers with at least ``MIN_OBSERVATIONS`` returns, not all of them zero."""
    ticker_window = Window.partitionBy("ticker")
    has_nonzero = (F.array_max("values") != 0) | (F.array_min("values") != 0)
    eligible = (
        F.sum(F.size("values")).over(ticker_window) >= MIN_OBSERVATIONS
    ) & F.bool_or(has_nonzero).over(ticker_window)
    return (
        pack_returns(daily_returns(bars))
        .withColumn("eligible", eligible)
        .filter("eligible")
        .drop("eligible")
    )


def _compute_signatures(series: DataFrame, lsh_params: LshParams) -> DataFrame:
    """Compute LSH signatures as ``ticker, block, sketch, keys``. A vector and its negation get the same band keys."""
    bands, bits = lsh_params.bands, lsh_params.bits

    def hash_block(rows: pa.Table) -> pa.Table:
        block = Block(rows)
        projections = np.zeros((len(block), _SKETCH_BITS + bands * bits))
        for span in np.unique(block.spans):
            planes = np.random.default_rng([_SEED, span % 2**32]).standard_normal(
                (SPAN_DAYS, projections.shape[1])
            )
            ticker_indices, values = block.dense(span)
            projections[ticker_indices] += np.nan_to_num(values) @ planes
        sketches = np.packbits(projections[:, :_SKETCH_BITS] > 0, axis=1).view(np.int64)
        signs = (projections[:, _SKETCH_BITS:] > 0).reshape(len(block), bands, bits)
        keys = (signs ^ signs[:, :, :1]) @ (1 << np.arange(bits))
        columns = (
            block.tickers,
            pa.repeat(rows["block"][0], len(block)),
            list(sketches),
            list(keys),
        )
        return pa.table(dict(zip(("ticker", "block", "sketch", "keys"), columns)))

    schema = "ticker string, block bigint, sketch array<bigint>, keys array<bigint>"
    return series.groupBy("block").applyInArrow(hash_block, schema)


def _find_candidate_blocks(signatures: DataFrame, lsh_params: LshParams) -> DataFrame:
    """Return ``ticker, partner``, where ``partner`` is a block containing a candidate match for the ticker.

    Bucket members are collected per block and scanned until the first match, so even a bucket with
    many duplicates yields one row per ticker and block rather than one per pair.
    """
    entries = signatures.select(
        "ticker", "block", "sketch", F.posexplode("keys").alias("band", "key")
    ).select("ticker", "block", "sketch", F.xxhash64("band", "key").alias("bucket"))
    bucket_members = entries.groupBy("bucket", F.col("block").alias("partner")).agg(
        F.collect_list(F.struct("ticker", "sketch")).alias("mates")
    )

    def is_candidate(member: Column) -> Column:
        word_distances = [
            F.bit_count(member["sketch"][i].bitwiseXOR(F.col("sketch")[i]))
            for i in range(_SKETCH_WORDS)
        ]
        deviation_from_random = F.abs(
            reduce(operator.add, word_distances) - _SKETCH_BITS // 2
        )
        return (member["ticker"] != F.col("ticker")) & (
            deviation_from_random >= _SKETCH_BITS // 2 - lsh_params.sketch_distance
        )

    joined = salted_join(entries.drop("block"), bucket_members, "bucket", ["ticker"])
    return (
        joined.filter(F.exists("mates", is_candidate))
        .select("ticker", "partner")
        .distinct()
    )

"""Sample sources to target weights by thresholding a hash of ``doc_id``, without sorting documents.

Each source is repeated in full as many times as its target allows. The remainder is filled with documents
whose hash is below a threshold. To find the threshold, word counts are aggregated by source and hash bucket,
and only the bucket where the cumulative sum crosses the budget is subdivided, until it holds a single document.
All budgets use the same hash, so a smaller mix is a subset of every larger one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.llm.corpus import (
    typed_literal,
    select_id_and_text,
    get_shuffle_partitions,
    unique_column_name,
)
from marketbars.llm.lookups import lookup_join
from marketbars.sources.workspace import stage

_HASH_BITS = 56
_BUCKET_BITS = 8


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def assign_cyclic_weights(
    sources: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return ``source, weight``, assigning weights round-robin to sources in code point order, nulls last.

    Sources are numbered within range partitions, so this scales to one source per site in a web crawl.
    """
    sort_order = F.asc_nulls_last("source")
    num_partitions = get_shuffle_partitions(sources)
    partitioned_df = sources.select("source").repartitionByRange(
        num_partitions, sort_order
    )
    staged_df = stage(
        partitioned_df.withColumn("part", F.spark_partition_id()), "source-ranges"
    )
    counts = dict(staged_df.groupBy("part").count().collect())
    offsets = typed_literal(
        list(
            accumulate(
                (counts.get(part, 0) for part in range(num_partitions)), initial=0
            )
        ),
        "array<bigint>",
    )
    row_index = (
        offsets[F.col("part")]
        + F.row_number().over(Window.partitionBy("part").orderBy(sort_order))
        - 1
    )
    return staged_df.select(
        "source",
        F.lit([float(weight) for weight in weight_cycle])[
            row_index % len(weight_cycle)
        ].alias("weight"),
    )


@dataclass(frozen=True)
class CorpusStats:
    """Per-row word counts and hashes, computed in one scan of the text, and ``source, source_size`` totals.

    Null text has size 0, and a null source is treated as a regular source. Rows that share a ``doc_id``,
    including null, are counted individually but are included or excluded together.
    """

    rows: DataFrame
    sources: DataFrame
    seed: int

    @classmethod
    def of(cls, documents: DataFrame, seed: int = 0) -> CorpusStats:
        sizes_df = select_id_and_text(documents, "source").select(
            "doc_id", "source", word_count(F.col("text")).alias("size")
        )
        rows = stage(sizes_df, "document-sizes").withColumn(
            "hash", _hash_doc_id(F.col("doc_id"), seed)
        )
        return cls(
            rows,
            stage(
                rows.groupBy("source").agg(F.sum("size").alias("source_size")),
                "source-sizes",
            ),
            seed,
        )


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a mix. ``cuts`` has ``budget, source, source_size, target, passes, threshold``."""

    cuts: DataFrame
    seed: int

    def with_copies(self, documents: DataFrame, budget: float) -> DataFrame:
        """Add or replace ``copies``, the number of times a row is sampled (0 if its source is not in the plan)."""
        return self._joined(documents, budget, "copies")

    def take(self, documents: DataFrame, budget: float) -> DataFrame:
        """Return each row, with all its columns, once for every time it is sampled."""
        copies_col = unique_column_name(documents, "copies")
        counted_df = self._joined(documents, budget, copies_col)
        return counted_df.withColumn(
            copies_col,
            F.explode(F.array_repeat(F.lit(0), F.col(copies_col).cast("int"))),
        ).drop(copies_col)

    def _joined(
        self, documents: DataFrame, budget: float, output_col: str
    ) -> DataFrame:
        plan_col = unique_column_name(documents, "cut")
        plan_df = self.cuts.filter(F.col("budget") == budget).select(
            "source", F.struct("passes", "threshold").alias(plan_col)
        )
        joined_df = _join_documents_to_sources(documents, plan_df, "left")
        below_threshold = (
            _hash_doc_id(F.col("doc_id"), self.seed) < F.col(plan_col)["threshold"]
        )
        return joined_df.withColumn(
            output_col,
            F.coalesce(
                F.col(plan_col)["passes"] + below_threshold.cast("long"), F.lit(0)
            ),
        ).drop(plan_col)


def plan_mix(
    stats: CorpusStats, weights: DataFrame, budgets: Sequence[float], max_passes: float
) -> MixPlan:
    """Plan a mix for each budget, expressed as a multiple of the corpus size.

    Each budget is allocated by ``weights`` (``source, weight``); unlisted sources have weight 0. A target is
    capped at ``max_passes`` times its source's size, and the excess is redistributed to the other sources. Each
    source's sampled word count is within half a document of its target. An empty corpus yields an empty mix.
    """
    if not budgets or min(budgets) < 0 or max_passes <= 0:
        raise ValueError(
            "A mix needs budgets of 0 or more and a positive number of passes"
        )
    source_weights = weights.groupBy("source").agg(
        F.greatest(F.sum("weight"), F.lit(0.0)).alias("weight")
    )
    sources = stage(
        _join_sources(stats.sources, source_weights, "left").fillna(0.0, ["weight"]),
        "source-weights",
    )
    targets = reduce(
        DataFrame.union,
        [_compute_targets(sources, budget, max_passes) for budget in set(budgets)],
    )
    target_words = F.round("target").cast("long")
    size = F.greatest("source_size", F.lit(1))
    targets = targets.withColumns(
        {
            "passes": ((target_words - target_words % size) / size).cast("long"),
            "wanted": target_words % size,
        }
    )
    thresholds = _find_sampling_thresholds(
        stats.rows,
        targets.filter(F.col("wanted") > 0).select("budget", "source", "wanted"),
    )
    plan_df = _join_sources(
        targets.drop("wanted"), thresholds, "left", "budget"
    ).fillna(0, ["threshold"])
    return MixPlan(stage(plan_df, "mix"), stats.seed)


def build_mix_report(stats: CorpusStats, plan: MixPlan, budget: float) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, source, copies`` per row. ``taken`` is in words."""
    targets = plan.cuts.filter(F.col("budget") == budget).select(
        "source", "source_size", "target"
    )
    joined_df = _join_documents_to_sources(
        plan.with_copies(stats.rows, budget), targets, "inner"
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return joined_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def _hash_doc_id(doc_id: Column, seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(doc_id.cast("long"), F.lit(seed)), 64 - _HASH_BITS
    )


def _join_documents_to_sources(
    documents: DataFrame, source_df: DataFrame, how: str, *extra_keys: str
) -> DataFrame:
    """Join per-source columns onto documents. The ``source`` join key may be null or heavily skewed."""
    key_col = unique_column_name(documents, "key")
    null_safe_key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    lookup_df = source_df.withColumn(key_col, null_safe_key).drop("source")
    return lookup_join(
        documents.withColumn(key_col, null_safe_key),
        lookup_df,
        [key_col, *extra_keys],
        ["doc_id"],
        how,
    ).drop(key_col)


def _join_sources(
    left_df: DataFrame, right_df: DataFrame, how: str, *extra_keys: str
) -> DataFrame:
    """Join two per-source DataFrames using null-safe equality."""
    key_aliases = {key: f"their_{key}" for key in ("source", *extra_keys)}
    conditions = [
        F.col(left_key).eqNullSafe(F.col(right_key))
        for left_key, right_key in key_aliases.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _compute_targets(sources: DataFrame, budget: float, max_passes: float) -> DataFrame:
    """Compute targets by water-filling: raise words per unit weight until uncapped sources absorb the excess."""
    cap = F.col("source_size") * float(max_passes)
    weight = F.col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap < weight * words_per_weight
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            target = F.least(cap, weight * words_per_weight).alias("target")
            return sources.select(
                F.lit(float(budget)).alias("budget"), "source", "source_size", target
            )
        words_per_weight = (
            budget * total_size - max_passes * capped_size
        ) / uncapped_weight
        prev_n_capped = n_capped


def _find_sampling_thresholds(rows: DataFrame, pending_df: DataFrame) -> DataFrame:
    """Return ``budget, source, threshold``, with the hash threshold that samples closest to ``wanted`` words."""
    pending_df = pending_df.withColumn("bucket", F.lit(0).cast("long"))
    threshold_dfs = []
    for level in reversed(range(math.ceil(_HASH_BITS / _BUCKET_BITS))):
        bucketed_df = rows.withColumn(
            "bucket", F.shiftright("hash", (level + 1) * _BUCKET_BITS)
        )
        candidates_df = _join_documents_to_sources(
            bucketed_df, pending_df, "inner", "bucket"
        )
        sub_bucket = F.shiftright("hash", level * _BUCKET_BITS).alias("bucket")
        histogram = candidates_df.groupBy("budget", "source", "wanted", sub_bucket).agg(
            F.sum("size").alias("size"),
            F.min("hash").alias("lowest"),
            F.max("hash").alias("highest"),
        )
        preceding_size = F.sum("size").over(
            Window.partitionBy("budget", "source").orderBy("bucket")
        ) - F.col("size")
        remaining_df = histogram.withColumn("wanted", F.col("wanted") - preceding_size)
        boundary_df = stage(
            remaining_df.filter(F.col("wanted").between(1, F.col("size"))),
            "boundary-buckets",
        )
        include_boundary = (F.col("wanted") * 2 >= F.col("size")).cast("long")
        resolved_df = boundary_df.filter(F.col("lowest") == F.col("highest"))
        threshold_dfs.append(
            resolved_df.select(
                "budget",
                "source",
                (F.col("lowest") + include_boundary).alias("threshold"),
            )
        )
        pending_df = boundary_df.filter(F.col("lowest") < F.col("highest")).select(
            "budget", "source", "wanted", "bucket"
        )
        if pending_df.isEmpty():
            break
    return reduce(DataFrame.union, threshold_dfs)

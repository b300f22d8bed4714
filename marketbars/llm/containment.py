"""Exact set containment join: find every (block, template) pair where the block has enough of the template's tokens.

Tokens are ordered by block frequency, rarest first. A pair's first common token must then be in the template's
prefix (prefix filter), the block must be long enough (length filter), and enough tokens must follow that token
in the block (positional filter). The exact overlap is computed only for candidates that pass all three filters.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.reshape import prevent_inlining
from marketbars.llm.corpus import typed_literal, create_literal_df

MAX_TEMPLATE_TOKENS = 200_000


def containment_join(
    blocks: DataFrame, templates: Sequence[frozenset[int]], threshold: float
) -> DataFrame:
    """Join each block to the templates whose containment in it is at least ``threshold``.

    Returns the columns of ``blocks`` except ``tokens``, the ``template`` index, and ``containment``, the fraction
    of the template's tokens found in the block. A block's ``tokens`` must be distinct, zero-based IDs from the
    templates' vocabulary.
    """
    if (
        not 0 < threshold <= 1
        or not all(templates)
        or sum(map(len, templates)) > MAX_TEMPLATE_TOKENS
    ):
        raise ValueError(
            f"Need a threshold in (0, 1], no empty template, and {MAX_TEMPLATE_TOKENS} tokens at most"
        )
    token_ranks = _rank_tokens_by_rarity(
        blocks, vocabulary=1 + max(map(max, templates), default=-1)
    )
    ranked_templates = [
        sorted(token_ranks[token] for token in tokens) for tokens in templates
    ]
    min_overlaps = [
        math.ceil(Fraction(threshold).limit_denominator() * len(tokens))
        for tokens in templates
    ]
    prefixes = [
        {"token": token, "template": template_id, "needed": min_overlaps[template_id]}
        for template_id, tokens in enumerate(ranked_templates)
        for token in tokens[: len(tokens) - min_overlaps[template_id] + 1]
    ]
    prefix_index = create_literal_df(
        blocks.sparkSession, prefixes, "token int, template int, needed int"
    )
    ranked_tokens = F.sort_array(
        F.transform(
            "tokens", lambda token: typed_literal(token_ranks, "array<int>")[token]
        )
    )
    length_filtered = blocks.filter(F.size("tokens") >= min(min_overlaps, default=1))
    probes = length_filtered.withColumn("tokens", prevent_inlining(ranked_tokens))
    prefix_hits = probes.select(
        "*", F.posexplode("tokens").alias("position", "token")
    ).join(F.broadcast(prefix_index), "token")
    candidates = prefix_hits.filter(
        F.size("tokens") - F.col("position") >= F.col("needed")
    )
    template_tokens = typed_literal(ranked_templates, "array<array<int>>")[
        F.col("template")
    ]
    overlaps = candidates.withColumn(
        "common", prevent_inlining(F.array_intersect("tokens", template_tokens))
    )
    matches = overlaps.filter(
        (F.size("common") >= F.col("needed"))
        & (F.array_min("common") == F.col("token"))
    )
    passthrough_cols = [name for name in blocks.columns if name != "tokens"]
    return matches.select(
        *passthrough_cols,
        "template",
        (F.size("common") / F.size(template_tokens)).alias("containment"),
    )


def _rank_tokens_by_rarity(blocks: DataFrame, vocabulary: int) -> list[int]:
    """Return each token's frequency rank across all blocks, rarest first. The vocabulary size bounds the collect."""
    counts = dict(
        blocks.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    sorted_tokens = sorted(range(vocabulary), key=lambda token: counts.get(token, 0))
    return sorted(range(vocabulary), key=sorted_tokens.__getitem__)

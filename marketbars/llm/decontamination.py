"""Find documents that contain a benchmark item, verbatim or lightly edited.

A sliding window with the same word count as an item moves over each document, one word at a time. Each
window's SimHash is looked up in a multi-index of item fingerprints, which returns every item of that size
within a Hamming radius. Candidates are verified by the exact weighted Jaccard similarity of the shingle sets.

Fingerprinting is the expensive step, so windows that provably cannot match are pruned first: those where
the total weight of shingles that occur in the benchmark is too low to reach the similarity threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.reshape import prevent_inlining
from marketbars.llm.corpus import (
    broadcast_if_small,
    select_id_and_text,
    get_shuffle_partitions,
    exclude_doc_ids,
)
from marketbars.llm.lookups import lookup_join, bloom_prefilter
from marketbars.llm.simhash import (
    MAX_SHINGLES,
    HammingIndex,
    hamming_distance,
    shingle_at,
    simhash,
    total_weight,
    weighted_jaccard,
    tokenize,
)
from marketbars.sources.workspace import stage


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds for matching a window to a benchmark item.

    A match needs a Hamming distance of at most ``radius`` (out of 60 bits) and a score of at least ``similarity``.
    Fingerprints differ by 16 bits on average at a similarity of 0.5, by 10 at 0.75, and by 0 for an exact copy.
    ``blocks`` trades index size against the number of candidate pairs, and does not affect the result.
    """

    shingle_words: int = 3
    similarity: float = 0.5
    radius: int = 19
    blocks: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1 or self.shingle_words < 1:
            raise ValueError(
                f"The similarity must lie in (0, 1] and a shingle have a word: {self}"
            )


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the best window for each matching (document, benchmark item) pair.

    The output columns are ``doc_id, item_id, similarity, distance, first_word, n_words``.

    Words are lowercased runs of letters and digits, indexed from 0. Ties go to the earliest window. Null and
    empty texts, and items shorter than a shingle, never match. A document shorter than an item is treated as
    a single window. Texts are not truncated. Rows that share an ID, including null, are reported as one, and
    other columns are ignored.
    """
    items = stage(
        _fingerprinted_items(benchmark, settings.shingle_words), "benchmark-items"
    )
    if not items.filter(F.col("size") > MAX_SHINGLES).isEmpty():
        raise ValueError(
            f"Split benchmark items of more than {MAX_SHINGLES} words into passages"
        )
    texts = select_id_and_text(documents)
    regions = stage(
        _extract_regions(
            texts,
            _find_candidate_regions(texts, items, settings),
            settings.shingle_words,
        ),
        "regions",
    )
    matches = stage(
        _match_windows(regions.drop("doc_id", "start").distinct(), items, settings),
        "matches",
    )
    doc_matches = lookup_join(
        regions.select("doc_id", "start", "region"),
        matches,
        ["region"],
        ["doc_id", "start"],
    )
    doc_matches = doc_matches.withColumn(
        "first_word", (F.col("start") + F.col("offset")).cast("long")
    )
    best_matches = _select_best_window(doc_matches, ["doc_id", "item_id"], "first_word")
    return best_matches.select(
        "doc_id", "item_id", "similarity", "distance", "first_word", "n_words"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the rows whose ``doc_id`` is reported by ``find_leaks``, preserving all columns."""
    return exclude_doc_ids(documents, find_leaks(documents, benchmark, settings))


def _index_range(start: Column, count: Column) -> Column:
    return F.when(count > 0, F.sequence(start, start + count - 1))


def _build_shingles(
    words: Column, start: Column, count: Column, shingle_words: int
) -> Column:
    return F.transform(
        _index_range(start, count),
        lambda position: shingle_at(words, position, shingle_words),
    )


def _with_words(texts: DataFrame, shingle_words: int) -> DataFrame:
    tokenized = texts.withColumn(
        "words", prevent_inlining(tokenize(F.col("text")))
    ).drop("text")
    return tokenized.withColumn("n_shingles", F.array_size("words") - shingle_words + 1)


def _with_fingerprint(df: DataFrame, shingles_col: str, output_col: str) -> DataFrame:
    weighted = df.withColumn(
        "weight", prevent_inlining(total_weight(F.col(shingles_col)))
    )
    return weighted.withColumn(
        output_col, prevent_inlining(simhash(F.col(shingles_col), F.col("weight")))
    ).drop("weight")


def _fingerprinted_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    tokenized = _with_words(
        benchmark.select("item_id", "text").distinct(), shingle_words
    ).filter(F.col("n_shingles") > 0)
    shingles = _build_shingles(
        F.col("words"), F.lit(0), F.col("n_shingles"), shingle_words
    )
    items = tokenized.select(
        "item_id", F.col("n_shingles").alias("size"), shingles.alias("item")
    )
    return _with_fingerprint(items, "item", "item_fingerprint")


def _find_candidate_regions(
    texts: DataFrame, items: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Return ``doc_id, size, start, needed, known`` for regions that may contain a matching window of a given size.

    Regions are ``2 * size`` long and start at every multiple of ``size``, so each window fits in the region where
    it starts. ``known`` holds the region's shingles that occur in items of that size; their total weight must be
    at least ``needed``. A fixed-size Bloom filter prunes shingles map-side, so a large benchmark does not cause
    all of them to be shuffled.
    """
    min_item_weight = F.min(total_weight(F.array_distinct("item")))
    weight_thresholds = items.groupBy("size").agg(
        F.floor(min_item_weight * settings.similarity).alias("needed")
    )
    item_shingles = stage(
        items.select("size", F.explode("item").alias("shingle"))
        .distinct()
        .join(weight_thresholds, "size"),
        "shingles",
    )
    positions = _with_words(texts, settings.shingle_words).select(
        "doc_id",
        "words",
        F.explode(_index_range(F.lit(0), F.col("n_shingles"))).alias("position"),
    )
    shingle = shingle_at(F.col("words"), F.col("position"), settings.shingle_words)
    prefiltered = bloom_prefilter(
        positions.select("doc_id", "position", shingle.alias("shingle")),
        item_shingles,
        "shingle",
    )
    hits = lookup_join(prefiltered, item_shingles, ["shingle"], ["doc_id", "position"])
    region_start = F.col("position") - F.col("position") % F.col("size")
    region_hits = hits.withColumn(
        "start", F.explode(F.array(region_start, region_start - F.col("size")))
    )
    regions = region_hits.filter(F.col("start") >= 0).groupBy(
        "doc_id", "size", "start", "needed"
    )
    return regions.agg(F.collect_set("shingle").alias("known")).filter(
        total_weight(F.col("known")) >= F.col("needed")
    )


def _extract_regions(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Add each region's ``shingles``, its number of ``windows``, and a ``region`` hash shared by identical regions."""
    region = F.struct("size", "start", "needed", F.sort_array("known").alias("known"))
    regions_by_doc = stage(
        candidates.groupBy(F.col("doc_id").alias("id")).agg(
            F.collect_list(region).alias("all")
        ),
        "suspects",
    )
    joined = texts.join(
        broadcast_if_small(regions_by_doc), F.col("doc_id").eqNullSafe(F.col("id"))
    )
    regions = _with_words(joined, shingle_words).select(
        "doc_id", "words", "n_shingles", F.inline("all")
    )
    size = F.col("size")
    start = F.col("start")
    n_shingles = F.col("n_shingles")
    n_windows = F.least(size, F.greatest(n_shingles - size, F.lit(0)) + 1 - start)
    words = F.slice("words", start + 1, 2 * size + shingle_words - 2)
    sliced = regions.filter((n_windows > 0) & (n_shingles > 0)).select(
        "doc_id",
        "start",
        "size",
        "needed",
        "known",
        n_windows.alias("windows"),
        prevent_inlining(words).alias("cut"),
    )
    shingles = _build_shingles(
        F.col("cut"), F.lit(0), F.array_size("cut") - shingle_words + 1, shingle_words
    )
    shingled = sliced.withColumn("shingles", shingles).drop("cut")
    return shingled.withColumn("region", F.xxhash64("size", "windows", "shingles"))


def _match_windows(
    regions: DataFrame, items: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Return the best window per region and item, using the Hamming index and verifying by exact similarity."""
    index = HammingIndex(settings.radius, settings.blocks)
    keyed_items = items.withColumn(
        "key", F.explode(index.neighbour_keys(F.col("item_fingerprint")))
    )
    index_entries = stage(
        keyed_items.select("size", "key", "item_fingerprint"), "hamming-index"
    )
    repartitioned = regions.repartition(get_shuffle_partitions(regions), "region")
    windows = repartitioned.withColumn(
        "offset", F.explode(_index_range(F.lit(0), F.col("windows")))
    )
    windows = windows.withColumn(
        "window", F.slice("shingles", F.col("offset") + 1, F.col("size"))
    )
    eligible_windows = windows.filter(
        total_weight(F.array_intersect("window", "known")) >= F.col("needed")
    )
    probes = _with_fingerprint(
        eligible_windows.select("region", "size", "offset", "window"),
        "window",
        "fingerprint",
    )
    window_fingerprint = F.col("fingerprint")
    item_fingerprint = F.col("item_fingerprint")
    index_hits = probes.withColumn(
        "key", F.explode(index.keys(window_fingerprint))
    ).join(broadcast_if_small(index_entries), ["size", "key"])
    candidates = index_hits.filter(
        index.is_match(window_fingerprint, item_fingerprint, F.col("key"))
    )
    scored = candidates.join(
        broadcast_if_small(items), ["size", "item_fingerprint"]
    ).withColumns(
        {
            "similarity": weighted_jaccard(F.col("window"), F.col("item")),
            "distance": hamming_distance(window_fingerprint, item_fingerprint),
            "n_words": (F.array_size("window") + settings.shingle_words - 1).cast(
                "long"
            ),
        }
    )
    return _select_best_window(scored, ["region", "item_id"], "offset").filter(
        F.col("similarity") >= settings.similarity
    )


def _select_best_window(
    windows: DataFrame, keys: list[str], position_col: str
) -> DataFrame:
    best = F.min(
        F.struct(
            (-F.col("similarity")).alias("rank"),
            position_col,
            "similarity",
            "distance",
            "n_words",
        )
    )
    return (
        windows.groupBy(*keys)
        .agg(best.alias("best"))
        .select(*keys, "best.*")
        .drop("rank")
    )

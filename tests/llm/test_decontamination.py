"""Test SimHash, the Hamming multi-index and leak detection against brute-force reference implementations."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from marketbars.llm.corpus import BENCHMARK
from marketbars.llm.decontamination import LeakSettings, drop_contaminated, find_leaks
from marketbars.llm.simhash import (
    HammingIndex,
    shingle_at,
    simhash,
    total_weight,
    tokenize,
)
from tests.building import make_df
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_document_rows,
    documents,
    replace_random_words,
    ids,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    generate_text(1, 14),
    generate_text(2, 30),
    generate_text(3, 30),
    generate_text(4, 59),
    generate_text(2, 30),
    None,
    "",
    "too short",
]


def compute_simhash(shingles):
    votes = [
        sum((shingle & 15) * (1 if shingle >> bit & 1 else -1) for shingle in shingles)
        for bit in range(4, 64)
    ]
    return sum(1 << bit for bit, vote in enumerate(votes) if vote > 0)


def compute_shingle_weight(shingles):
    return sum(shingle & 15 for shingle in shingles)


def scan(doc_shingles, item_shingles, settings):
    for start in range(max(1, len(doc_shingles) - len(item_shingles) + 1)):
        window = doc_shingles[start : start + len(item_shingles)]
        similarity = compute_shingle_weight(
            {*window} & {*item_shingles}
        ) / compute_shingle_weight({*window, *item_shingles})
        if similarity >= settings.similarity:
            distance = (
                compute_simhash(window) ^ compute_simhash(item_shingles)
            ).bit_count()
            if distance <= settings.radius:
                yield similarity, distance, start, len(window) + 2


def collect_shingles(spark, texts):
    words_df = make_corpus_df(spark, texts).select(
        "doc_id", tokenize(F.coalesce("text", F.lit(""))).alias("words")
    )
    shingles_col = F.transform(
        "words", lambda _, position: shingle_at(F.col("words"), position, 3)
    )
    return [
        row[0][:-2] for row in words_df.orderBy("doc_id").select(shingles_col).collect()
    ]


@pytest.fixture(scope="module")
def benchmark(spark):
    return with_conflicting_columns(
        make_df(
            spark, [*enumerate(BENCHMARK_ITEMS), (0, BENCHMARK_ITEMS[0])], BENCHMARK
        )
    )


def test_simhash_is_weighted_majority_per_bit(spark):
    rng = random.Random(0)
    shingle_arrays = [
        [rng.randrange(-(2**63), 2**63) for _ in range(length)]
        for length in (0, 1, 2, 7, 500)
    ]
    df = make_df(
        spark, [(array,) for array in shingle_arrays], "shingles array<bigint>"
    )
    actual = df.select(
        "shingles", simhash(F.col("shingles"), total_weight(F.col("shingles")))
    ).collect()
    assert all(
        fingerprint == compute_simhash(shingles) for shingles, fingerprint in actual
    )


@pytest.mark.parametrize(("radius", "blocks"), [(3, 4), (9, 4), (19, 5)])
def test_hamming_index_matches_each_pair_within_radius_exactly_once(
    spark, radius, blocks
):
    rng = random.Random(radius)
    index = HammingIndex(radius, blocks)
    base_hash = rng.getrandbits(60)
    probe_hashes = [
        base_hash ^ sum(1 << bit for bit in rng.sample(range(60), n % (radius + 3)))
        for n in range(600)
    ]
    indexed_col = F.col("one")
    probe_col = F.col("other")
    indexed_df = make_df(spark, [(base_hash,)], "one bigint").withColumn(
        "key", F.explode(index.neighbour_keys(indexed_col))
    )
    probes_df = make_df(
        spark, [(bits,) for bits in probe_hashes], "other bigint"
    ).withColumn("key", F.explode(index.keys(probe_col)))
    matches = (
        probes_df.join(indexed_df, "key")
        .filter(index.is_match(indexed_col, probe_col, F.col("key")))
        .collect()
    )
    assert sorted(row.other for row in matches) == sorted(
        bits for bits in probe_hashes if (bits ^ base_hash).bit_count() <= radius
    )


def test_find_leaks_matches_brute_force_window_scan(spark, benchmark):
    injected_texts = [
        f"{generate_text(100 + seed, seed * 7 % 45)} {replace_random_words(BENCHMARK_ITEMS[seed % 4], seed, seed % 7)} {generate_text(200, seed % 3 * 9)}"
        for seed in range(28)
    ]
    reformatted_item = BENCHMARK_ITEMS[1].upper().replace(" ", "!!\n")
    texts = [
        *injected_texts,
        reformatted_item,
        f"{BENCHMARK_ITEMS[0]} {BENCHMARK_ITEMS[0]}",
        generate_text(4, 50),
        generate_text(4, 12),
        generate_text(9, 200),
        *EDGE_CASE_TEXTS,
    ]
    pairs = product(
        enumerate(collect_shingles(spark, texts)),
        enumerate(collect_shingles(spark, BENCHMARK_ITEMS[:5])),
    )
    matches_by_pair = {
        (doc_id, item_id): list(scan(doc, item, LeakSettings()))
        for (doc_id, doc), (item_id, item) in pairs
    }
    expected = [
        (*pair, *max(matches, key=lambda match: match[0]))
        for pair, matches in matches_by_pair.items()
        if matches
    ]
    leaks = sorted(
        map(
            tuple,
            find_leaks(
                with_conflicting_columns(make_corpus_df(spark, texts)), benchmark
            ).collect(),
        )
    )
    assert leaks == expected
    lightly_edited_ids = {seed for seed in range(28) if seed % 7 <= 1}
    assert (
        lightly_edited_ids | {28, 29, 30}
        <= {leak[0] for leak in leaks}
        <= set(range(31))
    )


def test_drops_all_rows_of_contaminated_document_regardless_of_leak_position(
    spark, benchmark, either_join
):
    rows = make_document_rows(
        [
            f"{generate_text(7, 60_000)} {BENCHMARK_ITEMS[3]}",
            BENCHMARK_ITEMS[0],
            generate_text(8),
            None,
        ],
        lang=None,
        source=None,
    )
    corpus_df = with_conflicting_columns(
        documents(
            spark, rows, rows[1:3], [(None, BENCHMARK_ITEMS[2], None, None, None)]
        )
    )
    clean_df = drop_contaminated(corpus_df, benchmark)
    assert (clean_df.columns, ids(clean_df)) == (corpus_df.columns, [2, 2, 3])


def test_empty_corpus_or_benchmark_has_no_leaks(spark, benchmark):
    assert find_leaks(make_corpus_df(spark, []), benchmark).collect() == []
    assert (
        find_leaks(make_corpus_df(spark, BENCHMARK_ITEMS), benchmark.limit(0)).collect()
        == []
    )

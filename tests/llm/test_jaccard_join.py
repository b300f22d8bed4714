"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from fractions import Fraction
from itertools import combinations

import pytest

from marketbars.llm.similarity import join
from marketbars.llm.similarity.join import (
    JoinSettings,
    drop_near_duplicates,
    jaccard_join,
)
from tests.comparing import brute_force_connected_components
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    make_document_rows,
    documents,
    replace_random_words,
    ids,
    generate_text,
    with_conflicting_columns,
)


def brute_force_jaccard_join(texts, shingle_size=5, threshold=Fraction(3, 4)):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    start_ranges = [
        range(max(len(words) - shingle_size + 1, bool(words))) for words in tokenized
    ]
    shingle_sets = [
        {tuple(words[start : start + shingle_size]) for start in starts}
        for words, starts in zip(tokenized, start_ranges)
    ]
    pairs = combinations(
        [doc_id for doc_id, shingles in enumerate(shingle_sets) if shingles], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if len(shingle_sets[a] & shingle_sets[b])
        >= threshold * len(shingle_sets[a] | shingle_sets[b])
    ]
    components = brute_force_connected_components(edges)[0]
    return {
        doc_id: (
            len(shingles),
            min(components.get(doc_id, [doc_id])),
            sum(doc_id in edge for edge in edges),
        )
        for doc_id, shingles in enumerate(shingle_sets)
    }


@pytest.fixture(scope="module")
def texts():
    vocabulary = [f"w{i}" for i in range(200)]
    transitive_chain = [
        " ".join(vocabulary[start : start + 60]) for start in (42, 0, 21, 7, 35, 14, 28)
    ]
    threshold_cases = [
        " ".join(vocabulary[150 : 150 + length]) for length in (44, 34, 33)
    ]
    edited_variants = [
        replace_random_words(generate_text(1, 90), seed, seed % 4) for seed in range(40)
    ]
    shared_passage_texts = [
        f"{generate_text(seed, seed % 30)} {generate_text(2, 70)}"
        for seed in range(100, 130)
    ]
    normalization_cases = [
        generate_text(3),
        generate_text(3).upper(),
        generate_text(3).replace(" ", "\n\t"),
        "two words",
        "É",
        "é",
        "a " * 30,
        "a " * 9,
    ]
    long_texts = [
        generate_text(4, 30_000),
        replace_random_words(generate_text(4, 30_000), 0, 700),
        generate_text(4, 20_000),
    ]
    return [
        *transitive_chain,
        *threshold_cases,
        *edited_variants,
        *shared_passage_texts,
        *normalization_cases,
        *EDGE_CASE_TEXTS * 2,
        *long_texts,
    ]


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(),
        JoinSettings(family_sets=3, list_entries=4),
        JoinSettings(2, 0.6, family_sets=1),
    ],
    ids=["default", "split_groups", "single_sets"],
)
def test_jaccard_join_matches_brute_force(spark, texts, settings):
    joined_df = jaccard_join(
        with_conflicting_columns(make_corpus_df(spark, texts)), settings
    )
    expected = brute_force_jaccard_join(
        texts, settings.shingle_words, settings.threshold
    )
    assert collect_by_id(joined_df, "n_shingles", "component_id", "n_links") == expected


def test_drop_near_duplicates_keeps_min_id_per_component(spark, texts):
    expected_ids = {
        component_id for _, component_id, _ in brute_force_jaccard_join(texts).values()
    }
    deduplicated_df = drop_near_duplicates(
        make_corpus_df(spark, texts), JoinSettings(family_sets=2, list_entries=2)
    )
    assert ids(deduplicated_df) == sorted(expected_ids)


@pytest.mark.parametrize(
    ("operator", "changes"), [(jaccard_join, 1), (drop_near_duplicates, 3)]
)
def test_large_near_duplicate_cluster_skips_pairwise_family_comparison(
    spark, monkeypatch, operator, changes
):
    def compare_asserting_no_pairs(
        families, pairs, threshold, original_compare=join.compare_families
    ):
        assert families.count() >= 30 and pairs.isEmpty()
        return original_compare(families, pairs, threshold)

    monkeypatch.setattr(join, "compare_families", compare_asserting_no_pairs)
    texts = [
        generate_text(1, 120),
        *[
            replace_random_words(generate_text(1, 120), seed, changes)
            for seed in range(399)
        ],
    ]
    result_df = operator(
        make_corpus_df(spark, texts), JoinSettings(family_sets=8, list_entries=4)
    )
    if operator is jaccard_join:
        assert collect_by_id(result_df, "component_id", "n_links") == dict.fromkeys(
            range(400), (0, 399)
        )
    else:
        assert ids(result_df) == [0]


def test_split_groups_match_brute_force_with_broadcast_disabled(
    spark, texts, no_broadcasts
):
    joined_df = jaccard_join(
        make_corpus_df(spark, texts), JoinSettings(family_sets=3, list_entries=4)
    )
    assert collect_by_id(
        joined_df, "n_shingles", "component_id", "n_links"
    ) == brute_force_jaccard_join(texts)


def test_drop_near_duplicates_keeps_one_row_per_group_with_broadcast_disabled(
    spark, no_broadcasts
):
    rows = make_document_rows(
        [
            generate_text(1),
            replace_random_words(generate_text(1), 0, 1),
            generate_text(2),
            None,
            None,
            "",
        ],
        lang=None,
        source=None,
    )
    null_id_row = (None, generate_text(1), None, None, None)
    duplicate_id_row = (2, "a lesser text", None, None, None)
    docs_df = with_conflicting_columns(
        documents(spark, rows, rows[:3], [null_id_row, duplicate_id_row])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert ids(deduplicated_df) == [0, 2, 3, 4, 5, None]
    assert collect_by_id(deduplicated_df, "text")[2] == generate_text(2)


@pytest.mark.parametrize("texts", [[], [None, " "]], ids=["no_rows", "no_words"])
def test_corpus_without_shingles_has_no_links(spark, texts):
    joined_df = jaccard_join(make_corpus_df(spark, texts))
    assert collect_by_id(
        joined_df, "n_shingles", "component_id", "n_links"
    ) == brute_force_jaccard_join(texts)


def test_zero_similarity_threshold_raises():
    with pytest.raises(ValueError, match="similarity"):
        JoinSettings(similarity=0)

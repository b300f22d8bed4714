"""Tests for the containment join against a brute-force reference, and for the license scan on known examples."""

import random
from fractions import Fraction

import pytest

from marketbars.llm.containment import containment_join
from marketbars.llm.license_templates import TEMPLATES
from marketbars.llm.licenses import scan_licenses
from tests.building import make_df, collect_sorted_tuples
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    make_document_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)

MIT_NOTICE = TEMPLATES["mit"][1]


@pytest.mark.parametrize("threshold", ["0.3", "0.8", "1"])
def test_containment_join_matches_brute_force(spark, threshold):
    rng = random.Random(0)
    templates = [
        frozenset(rng.sample(range(25), size)) for size in (1, 3, 5, 5, 10, 15, 25)
    ]
    blocks = [rng.sample(range(25), size % 26) for size in range(200)]
    blocks_df = make_df(spark, list(enumerate(blocks)), "block int, tokens array<int>")
    assert sorted(
        map(tuple, containment_join(blocks_df, templates, float(threshold)).collect())
    ) == [
        (block_id, template_id, len(template & {*tokens}) / len(template))
        for block_id, tokens in enumerate(blocks)
        for template_id, template in enumerate(templates)
        if len(template & {*tokens}) >= Fraction(threshold) * len(template)
    ]


def test_phrases_match_only_consecutive_words(spark):
    texts = [
        "CC-BY; cc_by all\nRIGHTS (reserved)",
        "x general public",
        "license ccby cc éby",
        "CC BY-NC 4.0",
        None,
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(make_corpus_df(spark, texts))
    ).documents
    assert collect_by_id(scanned_df, *scanned_df.columns[1:]) == {
        0: (7, 3, 0, 4, "cc-by,reserved", "cc-by,reserved", 1),
        1: (3, 0, None, None, "", "", 0),
        2: (4, 0, None, None, "", "", 0),
        3: (5, 1, 0, 0, "cc-by", "cc-by,cc-by-nc", 1),
        4: (0, 0, None, None, "", "", 0),
    }


def test_detects_edited_notice_at_any_offset_but_not_split_notice(spark):
    edited_notice = MIT_NOTICE.replace("person", "party").replace(", ", ",\n * ")
    split_notice = f"{MIT_NOTICE[:60]} {generate_text(1, 100)} {MIT_NOTICE[60:]}"
    texts_with_notice = [
        f"{generate_text(offset, offset)} {edited_notice} {generate_text(0, offset % 2 * 50)}"
        for offset in [*range(50), 100_000]
    ]
    scan = scan_licenses(
        make_corpus_df(spark, [*texts_with_notice, split_notice, *EDGE_CASE_TEXTS])
    )
    expected = [("mit", 17 / 19)] * len(texts_with_notice) + [("", 0)] * (
        1 + len(EDGE_CASE_TEXTS)
    )
    assert collect_by_id(scan.documents, "labels", "score") == dict(enumerate(expected))
    assert all(
        99_950 < row.first_word <= 100_002
        for row in scan.matches.filter("doc_id = 50").collect()
    )


def test_handles_duplicate_rows_null_ids_and_custom_templates(spark):
    rows = make_document_rows(["for internal use only"], lang=None, source=None)
    docs_df = documents(
        spark, rows, rows, [(None, "Internal use only!", None, None, None)]
    )
    scanned_df = scan_licenses(
        docs_df, {"internal": ["internal use only"]}, phrases={}
    ).documents
    assert collect_sorted_tuples(scanned_df, "doc_id", "labels") == [
        (0, "internal"),
        (0, "internal"),
        (None, "internal"),
    ]
    assert (
        collect_sorted_tuples(
            scan_licenses(docs_df, {}, {"use": "any"}).documents.distinct(), "labels"
        )
        == [("any",)] * 2
    )
    with pytest.raises(ValueError, match="empty template"):
        scan_licenses(docs_df, {"short": ["word"]})


def test_empty_corpus_returns_no_rows(spark):
    assert scan_licenses(make_corpus_df(spark, [])).documents.collect() == []

"""Tests for the predefined corpus queries against their reference SQL, and for the pipeline on synthetic cases."""

import os
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from marketbars.llm import queries, queries_sql
from marketbars.llm.corpus import BENCHMARK, DOCUMENTS, PAGES, read_documents
from marketbars.sources.workspace import stage
from tests.building import make_arrow_table
from tests.comparing import assert_same_table, run_sql
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    make_document_rows,
    replace_random_words,
    ids,
    generate_text,
    with_conflicting_columns,
)

CLEAN, COPY, NEAR_COPY, LEAKING, SHOUTING, SHARING = range(9_000, 9_006)


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    """Return a directory containing the smallest sample tables plus edge-case and synthetic rows."""
    clean_text = generate_text(1, 200)
    contaminated_text = f"{generate_text(2)} {generate_text(3, 25)}"
    shared_passage_text = f"{generate_text(1, 60)} {generate_text(5)}"
    synthetic_texts = [
        clean_text,
        clean_text,
        replace_random_words(clean_text, 0, 3),
        contaminated_text,
        generate_text(4).upper(),
        shared_passage_text,
    ]
    urls = [None, "", "HTTP://Example.NET/en/", "http://net", "a://b://c.org/fr/"]
    extra_data = {
        "documents": (
            DOCUMENTS,
            make_document_rows(synthetic_texts, CLEAN)
            + make_document_rows(EDGE_CASE_TEXTS, 9_100, None, None),
        ),
        "pages": (
            PAGES,
            [
                (9_000 - n, urls[n % 5], [None, "é" * 50, "x" * 99][n % 3])
                for n in range(9)
            ],
        ),
        "benchmark": (BENCHMARK, [(9_000, generate_text(3, 25))]),
    }
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, (schema, rows) in extra_data.items():
        extra_table = make_arrow_table(rows, schema)
        sample_table = pq.read_table(
            os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet")
        )
        pq.write_table(
            pa.concat_tables([sample_table.cast(extra_table.schema), extra_table]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.license_labels, queries_sql.LICENSE_PHRASES),
        (queries.source_mix, queries_sql.DOCUMENT_AND_SOURCE_SIZES),
        (queries.quality_verdicts, queries_sql.BASE_QUALITY),
        (queries.near_duplicate_components, queries_sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.url_verdicts, queries_sql.URL_RULE_MATCHES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, corpus_dir, query, sql):
    expected = run_sql(corpus_dir, sql)
    assert_same_table(
        query(spark, corpus_dir).toArrow().select(range(expected.num_columns)), expected
    )


def test_document_shards_match_source_sizes_and_checksums(spark, corpus_dir):
    source_rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    encoded_texts = {row["doc_id"]: (row["text"] or "").encode() for row in source_rows}
    expected = {
        doc_id: (len(text) + 1, zlib.crc32(text))
        for doc_id, text in encoded_texts.items()
    }
    assert (
        collect_by_id(queries.document_shards(spark, corpus_dir), "size", "text_crc32")
        == expected
    )


def test_benchmark_leaks_match_quoted_items(spark, corpus_dir):
    expected = run_sql(corpus_dir, queries_sql.QUOTED_ITEMS)
    assert_same_table(
        queries.benchmark_leaks(spark, corpus_dir)
        .select("doc_id", "item_id")
        .toArrow(),
        expected,
    )


def test_each_stage_consumes_previous_stage_output(spark, corpus_dir, monkeypatch):
    docs_df = with_conflicting_columns(read_documents(spark, corpus_dir))
    stage_outputs = []

    def stage_and_capture(df, name):
        stage_outputs.append(stage(df, name))
        return stage_outputs[-1]

    monkeypatch.setattr(
        corpus_pipeline, "read_documents", lambda *args: docs_df.union(docs_df)
    )
    monkeypatch.setattr(corpus_pipeline, "stage", stage_and_capture)
    assert corpus_pipeline.run(spark, corpus_dir).columns == [
        *docs_df.columns,
        "shard",
        "slot",
    ]
    assert [output_df.columns for output_df in stage_outputs[:-1]] == [
        docs_df.columns
    ] * 4
    filtered, deduplicated, decontaminated, mixed, sharded = (
        Counter(ids(output_df)) for output_df in stage_outputs
    )
    assert [doc_id for doc_id in filtered if doc_id >= CLEAN] == [
        CLEAN,
        COPY,
        NEAR_COPY,
        LEAKING,
        SHARING,
    ]
    assert [doc_id for doc_id in deduplicated.elements() if doc_id >= CLEAN] == [
        CLEAN,
        LEAKING,
        SHARING,
    ]
    assert [doc_id for doc_id in decontaminated.elements() if doc_id >= CLEAN] == [
        CLEAN,
        SHARING,
    ]
    assert set(mixed) < set(decontaminated) and set(mixed.values()) == {1, 2}
    assert sharded == mixed


def test_every_stage_handles_empty_input(spark, corpus_dir):
    assert all(
        stage_fn(spark, make_corpus_df(spark, []), corpus_dir).isEmpty()
        for _, stage_fn in corpus_pipeline.STAGES
    )

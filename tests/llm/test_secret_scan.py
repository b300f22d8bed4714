"""Tests for candidate extraction against Python's regex engine, and for the random forest on held-out findings.

All keys and tokens in this module are randomly generated test data.
"""

import random
import re
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from marketbars.llm.secret_scan import (
    CANDIDATE_PATTERN,
    build_dictionary,
    find_candidates,
    scan_secrets,
    train_secret_model,
)
from tests.building import make_df, collect_sorted_tuples
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_document_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)

FINDINGS_SCHEMA = (
    "path string, value string, before string, after string, is_secret boolean"
)


def generate_token(seed):
    return "".join(
        random.Random(seed).choices(
            string.ascii_letters + string.digits, k=20 + seed % 20
        )
    )


def make_findings_df(spark, seeds):
    def make_finding_rows(seed):
        return [
            ("app/main.py", generate_token(seed), 'api_key = "', '"', True),
            (None, generate_token(seed), "password: ", None, True),
            ("tests/data.py", generate_token(seed), 'api_key = "', '"', False),
            ("app/main.py", generate_token(seed), 'checksum = "', '"', False),
            (
                "app/main.py",
                generate_text(seed, 6).title().replace(" ", ""),
                'api_key = "',
                '"',
                False,
            ),
        ]

    return make_df(
        spark,
        [finding for seed in seeds for finding in make_finding_rows(seed)],
        FINDINGS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_df = make_df(
        spark,
        [(None, None, None, None, True), ("", generate_token(0), "", "", None)],
        FINDINGS_SCHEMA,
    )
    return train_secret_model(
        make_findings_df(spark, range(80)).union(invalid_df),
        generate_text(0, 500).split(),
        max_rows=300,
        trees=9,
    )


def test_candidates_and_offsets_match_python_regex(spark):
    multi_token_text = f"é🙂 {generate_token(1)}=={generate_token(2)} {generate_token(3)}==\n{'a' * 15} {'b' * 16}"
    texts = [
        *EDGE_CASE_TEXTS,
        generate_token(4),
        multi_token_text,
        f"{generate_text(1, 60_000)} {generate_token(5)}",
        "c" * 300_000,
    ]
    rows = make_document_rows(texts, source=None)
    candidates_df = find_candidates(
        with_conflicting_columns(documents(spark, rows, rows))
    )
    expected = [
        (doc_id, match.start(), match[0])
        for doc_id, text in enumerate(texts)
        for match in re.finditer(CANDIDATE_PATTERN, text or "")
    ]
    assert collect_sorted_tuples(candidates_df, "doc_id", "start", "value") == sorted(
        expected, key=repr
    )
    assert collect_sorted_tuples(
        candidates_df.where(F.col("value") == generate_token(1)), "before", "after"
    ) == [("é🙂 ", "==")]


def test_accuracy_on_held_out_findings(spark, model):
    scored_df = model.score(
        make_findings_df(spark, range(100, 160)).withColumn("features", F.lit("mine"))
    )
    assert (
        scored_df.agg(
            F.avg(((F.col("probability") >= 0.5) == F.col("is_secret")).cast("double"))
        ).first()[0]
        > 0.97
    )


def test_compiled_trees_match_mllib_predictions(spark, monkeypatch):
    original_fit = RandomForestClassifier.fit
    captured = {}

    def spy_fit(estimator, training_df):
        captured.update(
            examples=training_df, forest=original_fit(estimator, training_df)
        )
        return captured["forest"]

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    noisy_df = make_findings_df(spark, range(20)).withColumn(
        "is_secret", F.crc32("value") % 2 == 0
    )
    scored_rows = (
        train_secret_model(noisy_df, [], trees=3, depth=4).score(noisy_df).collect()
    )
    trees = captured["forest"].trees
    expected = [
        sum(tree.predict(row.features) for tree in trees) / 3
        for row in captured["examples"].collect()
    ]
    assert sorted(row.probability for row in scored_rows) == sorted(expected)


def test_scan_separates_secrets_from_false_positives_without_python_udfs(spark, model):
    text = f'checksum = "{generate_token(201)}"\napi_key = "{generate_token(202)}"\n{generate_text(1)}'
    paths = {1: "app/main.py", 2: "tests/data.py", None: None}
    rows = [(doc_id, text, None, path, None) for doc_id, path in paths.items()]
    scanned_df = scan_secrets(with_conflicting_columns(documents(spark, rows)), model)
    assert scanned_df.count() == 6
    assert collect_sorted_tuples(scanned_df.where("is_secret"), "doc_id", "value") == [
        (1, generate_token(202)),
        (None, generate_token(202)),
    ]
    assert not re.search(
        "Python|Arrow|Pandas",
        scanned_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_dictionary_keeps_most_frequent_words_and_breaks_ties_alphabetically(spark):
    texts = ["Beta beta and alpha", "gamma and delta", None]
    assert build_dictionary(make_corpus_df(spark, texts), 3) == [
        "beta",
        "alpha",
        "delta",
    ]


def test_empty_corpus_returns_no_findings(spark, model):
    assert scan_secrets(make_corpus_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("taught", "verdict"),
    [("is_secret", True), ("NOT is_secret", False), ("false", True)],
)
def test_model_trained_on_fewer_than_two_classes_predicts_constant(
    spark, taught, verdict
):
    constant_model = train_secret_model(make_findings_df(spark, [0]).where(taught), [])
    assert collect_sorted_tuples(
        scan_secrets(make_corpus_df(spark, [generate_token(1)]), constant_model),
        "is_secret",
    ) == [(verdict,)]

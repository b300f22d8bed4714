"""Tests for text statistics, robust covariance estimation with injected outliers, and quality filtering."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketbars.llm.quality import drop_low_quality, evaluate_quality
from marketbars.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from marketbars.llm.text_statistics import compute_text_statistics
from tests.building import make_df
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus_df,
    make_document_rows,
    documents,
    ids,
    generate_text,
    with_conflicting_columns,
)


def counted_plainly(text):
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_adjacent_repeats = sum(
        word == next_word for word, next_word in zip(words, words[1:])
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        n_adjacent_repeats,
    )


def test_text_statistics_match_python_reference(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "a ", "é#\n", "\n", " \r"], k=length))
        for length in range(0, 200, 3)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(1, 8),
        generate_text(1, 8),
        generate_text(2, 400_000) + " " + generate_text(2, 9),
        generate_text(3),
    ]
    stats_df = compute_text_statistics(
        make_corpus_df(spark, texts).select(
            "doc_id", "text", F.lit("x").alias("n_words")
        )
    )
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_stutters",
    )
    assert collect_by_id(stats_df, *stat_columns) == dict(
        enumerate(map(counted_plainly, texts))
    )


@pytest.mark.parametrize(
    "probability, degrees, value",
    [(0.95, 1, 3.8415), (0.5, 2, 1.3863), (0.999, 8, 26.1245)],
)
def test_chi_square_quantile_matches_reference_values(probability, degrees, value):
    assert chi_square_quantile(probability, degrees) == pytest.approx(value, abs=1e-4)


def test_robust_covariance_ignores_20_percent_outliers_and_duplicates(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 360.0], [360.0, 400.0]])
    inliers = rng.multivariate_normal([50, -20], covariance, 4_000)
    outliers = rng.normal([150, -120], 3, (1_000, 2))
    rows = [
        (["all"], point)
        for point in [*inliers.tolist(), *outliers.tolist(), *[[900.0, 900.0]] * 5_000]
    ]
    points_df = make_df(
        spark,
        [*rows, (["tiny"], [0.0, 0.0])],
        "groups array<string>, vector array<double>",
    )
    models_df = fit_robust_covariance(
        points_df, dimensions=2, support=0.75, min_size=10
    )
    distance = squared_mahalanobis_distance(
        F.lit([70.0, -40.0]), F.col("centre"), F.col("whitening"), 2
    )
    (model,) = models_df.withColumn("distance", distance).collect()
    whitening = np.reshape(model.whitening, (2, 2))
    estimated_cov = np.linalg.inv(whitening.T @ whitening)
    assert (model.size, model.centre) == (5_001, pytest.approx([50, -20], abs=1.5))
    assert estimated_cov[0, 1] / math.sqrt(
        estimated_cov[0, 0] * estimated_cov[1, 1]
    ) == pytest.approx(0.9, abs=0.02)
    assert 400 <= estimated_cov[0, 0] <= 700
    assert model.distance == pytest.approx(
        np.square(whitening @ np.subtract([70, -40], model.centre)).sum()
    )


def test_quality_is_evaluated_per_language_and_source(spark):
    normal_texts = [generate_text(seed, 40 + seed) for seed in range(70)]
    uppercase_texts = [generate_text(seed).upper() for seed in range(70, 200)]
    # Deliberately degraded texts.
    low_quality_texts = [
        uppercase_texts[0],
        generate_text(1).replace(" ", "%%% "),
        generate_text(2).replace(" ", " | "),
        "spam " * 50,
        generate_text(3, 19),
    ]
    rows = [
        *make_document_rows(
            [
                *low_quality_texts,
                generate_text(4, 20),
                generate_text(5, 30_000),
                *normal_texts,
            ]
        ),
        *make_document_rows([normal_texts[0], *uppercase_texts], 100, "de", None),
        *make_document_rows([normal_texts[1], uppercase_texts[1]], 300, "en", "rare"),
        *make_document_rows(EDGE_CASE_TEXTS, 400, None, None),
    ]
    results = collect_by_id(
        evaluate_quality(with_conflicting_columns(documents(spark, rows))),
        "base_failed",
        "kept",
        "model",
    )
    outlier_ids = [
        doc_id
        for doc_id, (base_failed, kept, _) in results.items()
        if not base_failed and not kept
    ]
    assert sorted(outlier_ids) == [0, 1, 2, 100, 301]
    assert sorted(
        doc_id for doc_id, (base_failed, _, _) in results.items() if base_failed
    ) == [3, 4, *range(400, 408)]
    assert not any(base_failed and kept for base_failed, kept, _ in results.values())
    assert [results[doc_id][2] for doc_id in (100, 300)] == [
        '{"lang":"de","source":null}',
        '{"lang":"en"}',
    ]


def test_falls_back_to_base_rules_when_corpus_is_too_small_for_model(spark):
    rows = make_document_rows([generate_text(1), generate_text(2).upper(), None])
    docs_df = with_conflicting_columns(
        documents(spark, rows, rows, [(None, generate_text(3), None, None, None)])
    )
    filtered_df = drop_low_quality(docs_df)
    assert (filtered_df.columns, ids(filtered_df)) == (
        docs_df.columns,
        [0, 0, 1, 1, None],
    )


def test_empty_corpus_returns_no_rows(spark):
    assert evaluate_quality(make_corpus_df(spark, [])).collect() == []

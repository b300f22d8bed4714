"""Tests for language identification: Viterbi decoding, spans in mixed-language text and held-out accuracy."""

from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketbars.llm.corpus import read_documents
from marketbars.llm.language import predict_languages, train_language_model
from marketbars.llm.queries import predicted_languages
from marketbars.llm.viterbi import viterbi_decode
from tests.building import collect_sorted_tuples
from tests.llm.building import (
    SYLLABLES,
    collect_by_id,
    make_corpus_df,
    make_document_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Synthetic languages: two in Latin script and one in Cyrillic.
SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES,
    "bb": "zhö gwy qué xab fjo ech".split(),
    "cc": "ка ло ми ру сен тор".split(),
}


def generate_sentence(language, seed, n_words):
    return generate_text(seed, n_words, SYLLABLES_BY_LANGUAGE[language])


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        make_document_rows(
            [generate_sentence(lang, seed, 80) for seed in range(20)], lang=lang
        )
        for lang in SYLLABLES_BY_LANGUAGE
    ]
    edge_case_rows = [
        *make_document_rows([generate_sentence("aa", 0, 500)], lang=None),
        *make_document_rows([None, "", "42"], lang="bb"),
    ]
    return train_language_model(
        with_conflicting_columns(documents(spark, *training_rows, edge_case_rows))
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 25), min_size=1),
    st.integers(1, 4),
    st.integers(0, 12),
    st.integers(1, 9),
    st.randoms(),
)
def test_vectorized_viterbi_matches_sequential_best_score(
    lengths, n_labels, penalty, lane_words, rng
):
    offsets = np.cumsum([0, *lengths])
    scores = np.random.default_rng(rng.getrandbits(32)).integers(
        -6, 1, (offsets[-1], n_labels)
    )
    labels = viterbi_decode(scores, offsets, penalty, lane_words)
    assert (
        labels.tolist()
        == viterbi_decode(scores, offsets, penalty, lane_words=len(scores) + 1).tolist()
    )
    for start, end in pairwise(offsets):
        best_scores = np.zeros(n_labels)
        for word_scores in scores[start:end]:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + word_scores
            )
        doc_labels = labels[start:end]
        assert (
            scores[np.arange(start, end), doc_labels].sum()
            - penalty * np.count_nonzero(np.diff(doc_labels))
            == best_scores.max()
        )


def test_detects_language_spans_in_mixed_text(spark, model):
    segments = [
        (lang, generate_sentence(lang, 50, n_words))
        for lang, n_words in [("aa", 30), ("bb", 12), ("cc", 1), ("aa", 9)]
    ]
    text_with_foreign_word = (
        f"{generate_sentence('aa', 53, 9)} zhögwyqué {generate_sentence('aa', 54, 9)}"
    )
    long_text = (
        f"{generate_sentence('aa', 55, 100_000)} {generate_sentence('bb', 56, 300_000)}"
    )
    texts = [
        " \n".join(text for _, text in segments),
        text_with_foreign_word,
        long_text,
    ]
    predictions = collect_by_id(
        predict_languages(
            with_conflicting_columns(make_corpus_df(spark, texts)), model
        ),
        "lang_pred",
        "score",
        "spans",
    )
    language, score, spans = predictions[0]
    letter_counts = [len(text.replace(" ", "")) for _, text in segments]
    assert [(span.lang, texts[0][span.start : span.end]) for span in spans] == segments
    assert (language, score) == (
        "aa",
        (letter_counts[0] + letter_counts[3]) / sum(letter_counts),
    )
    assert predictions[1][:2] == ("aa", 1)
    assert (predictions[2][0], [span.lang for span in predictions[2][2]]) == (
        "bb",
        ["aa", "bb"],
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = make_document_rows(
        [None, "", " \n", "12 + 3 🙂", "語", "ъ", "İ", "kalo рука"],
        lang=None,
        source=None,
    )
    predictions_df = predict_languages(
        documents(spark, rows, rows[5:6], [(None, "kalo", None, None, None)]), model
    )
    assert collect_sorted_tuples(
        predictions_df, "doc_id", "lang_pred", "score", F.size("spans")
    ) == [
        *[(doc_id, "und", 0, 0) for doc_id in range(4)],
        *[
            (4, "aa", 1, 1),
            (5, "cc", 1, 1),
            (5, "cc", 1, 1),
            (6, "aa", 1, 1),
            (7, "aa", 0.5, 2),
            (None, "aa", 1, 1),
        ],
    ]


def test_training_and_prediction_handle_empty_input(spark, model):
    empty_model = train_language_model(make_corpus_df(spark, []))
    assert collect_sorted_tuples(
        predict_languages(make_corpus_df(spark, ["word"]), empty_model), "*"
    ) == [(0, "und", 0, [])]
    assert predict_languages(make_corpus_df(spark, []), model).collect() == []


def test_training_with_too_many_languages_raises(spark):
    with pytest.raises(ValueError, match="More than 2 languages"):
        train_language_model(
            documents(
                spark,
                *[
                    make_document_rows(["a"], lang=lang)
                    for lang in SYLLABLES_BY_LANGUAGE
                ],
            ),
            bucket_bits=23,
        )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = predicted_languages(spark, sample_dir).join(
        read_documents(spark, sample_dir), "doc_id"
    )
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("double")
    n_held_out, accuracy = (
        predictions_df.filter("held_out").agg(F.count("*"), F.avg(is_correct)).first()
    )
    assert n_held_out > 250 and accuracy > 0.98

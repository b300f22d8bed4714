"""Train a language identification model on labelled texts, and label documents and their per-language spans.

A word's script restricts the candidates to the languages written in it. Naive Bayes over the word's character
n-grams scores the candidates, and Viterbi decoding finds the best label sequence under a switching penalty.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.corpus import select_id_and_text
from marketbars.llm.scripts import NGRAM_ORDERS, SCRIPTS, WordCodePoints
from marketbars.llm.viterbi import viterbi_decode
from marketbars.llm.words import (
    CHUNK_BYTES,
    WHITESPACE,
    TextBatch,
    WordBatch,
    to_list_array,
    chunk_batches,
    offsets_to_segment_ids,
    run_offsets,
)

UNDETERMINED = "und"
BUCKET_BITS = 16
MAX_MODEL_CELLS = 2**24
SWITCH_PENALTY = 10.0

_QUANTIZATION_STEPS_PER_NAT = 64
_MAX_WORD_EVIDENCE = 8.0
_MIN_SCRIPT_SHARE = 0.01
_BACKGROUND_SHARE = 0.01
_LANGUAGES_PER_FULL_PIECE = 8
_SPAN_TYPE = "struct<start: bigint, end: bigint, lang: string>"
_PREDICTION_SCHEMA = (
    f"doc_id bigint, lang_pred string, score double, spans array<{_SPAN_TYPE}>"
)


@dataclass(frozen=True)
class LanguageModel:
    """N-gram bucket log-probabilities and script usage flags, with one row per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    uses_script: np.ndarray

    def score_words(
        self, vocabulary: pa.Array, excluded_score: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's quantized score per language (0 for the best language) and its letter count.

        Per-word evidence is clipped so that a single long name cannot start a new span. A script that no
        language uses does not exclude any language.
        """
        code_points = WordCodePoints(vocabulary)
        log_likelihoods = np.zeros((len(self.languages), code_points.n_words))
        for word_ids, buckets in code_points.grams(
            self.log_probabilities.shape[1].bit_length() - 1
        ):
            for total, log_probabilities in zip(
                log_likelihoods, self.log_probabilities
            ):
                total += (
                    np.bincount(
                        word_ids, log_probabilities[buckets], code_points.n_words
                    )
                    / NGRAM_ORDERS
                )
        letter_counts = code_points.letters_by_script()
        n_letters = letter_counts.sum(axis=1)
        is_candidate = (self.uses_script | ~self.uses_script.any(axis=0))[
            :, letter_counts.argmax(axis=1)
        ] | (n_letters == 0)
        evidence = np.maximum(
            log_likelihoods
            - log_likelihoods.max(axis=0, where=is_candidate, initial=-np.inf),
            -_MAX_WORD_EVIDENCE,
        )
        scores = np.where(
            is_candidate,
            np.rint(evidence * _QUANTIZATION_STEPS_PER_NAT),
            excluded_score,
        )
        return np.ascontiguousarray(scores.T, np.int32), n_letters


def train_language_model(
    labelled: DataFrame, bucket_bits: int = BUCKET_BITS
) -> LanguageModel:
    """Train a model from the n-gram and script counts of the full ``text`` of every row with a non-null ``lang``.

    Counts are pre-aggregated in each task, so the shuffled and collected data is bounded by languages times buckets.
    Raises ``ValueError`` if that product exceeds ``MAX_MODEL_CELLS``.
    """
    texts = labelled.select(
        F.col("text").cast("string"), F.col("lang").cast("string")
    ).filter(F.isnotnull("lang"))
    max_languages = MAX_MODEL_CELLS >> bucket_bits
    languages = sorted(
        row.lang
        for row in texts.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages need fewer than {bucket_bits} bucket bits"
        )
    count_partition = partial(
        _count_ngrams_and_scripts,
        languages=pa.array(languages, pa.string()),
        bucket_bits=bucket_bits,
    )
    aggregated = (
        texts.mapInArrow(count_partition, "language bigint, cell bigint, n double")
        .groupBy("language", "cell")
        .sum("n")
    )
    language_ids, cell_ids, cell_counts = (
        column.to_numpy() for column in aggregated.toArrow().columns
    )
    counts = np.zeros((len(languages), 2**bucket_bits + len(SCRIPTS)))
    counts[language_ids, cell_ids] = cell_counts
    ngram_freqs, script_freqs = (
        _normalize_rows(part) for part in np.hsplit(counts, [2**bucket_bits])
    )
    background = (ngram_freqs.sum(axis=0) + 2.0**-bucket_bits) / (len(languages) + 1)
    smoothed = (1 - _BACKGROUND_SHARE) * ngram_freqs + _BACKGROUND_SHARE * background
    return LanguageModel(
        tuple(languages),
        np.log(smoothed).astype(np.float32),
        script_freqs >= _MIN_SCRIPT_SHARE,
    )


def predict_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return ``doc_id, lang_pred, score, spans`` for each row, based only on its full ``text``.

    Spans are ``start, end, lang``, with zero-based, end-exclusive code point offsets. ``lang_pred`` is the
    language with the most letters, with ties broken by name, and ``score`` is its fraction of all letters.
    ``switch_penalty`` is in nats. If the text is null or has no letters, or the model has no languages, the
    result is ``und`` with score 0 and no spans. Duplicate rows are each labelled, and other columns are ignored.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))
    chunk_bytes = (
        CHUNK_BYTES
        * _LANGUAGES_PER_FULL_PIECE
        // max(_LANGUAGES_PER_FULL_PIECE, len(model.languages))
    )

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = LanguageModel(**broadcast_model.value)
        for chunk in chunk_batches(batches, chunk_bytes):
            columns = _predict_batch(
                TextBatch.of(chunk["text"]),
                local_model,
                round(switch_penalty * _QUANTIZATION_STEPS_PER_NAT),
            )
            yield pa.record_batch(
                [chunk["doc_id"], *columns], ["doc_id", "lang_pred", "score", "spans"]
            )

    texts = select_id_and_text(documents)
    if model.languages:
        return texts.mapInArrow(predict_partition, _PREDICTION_SCHEMA)
    undetermined_row = F.struct(
        "doc_id", F.lit(UNDETERMINED), F.lit(0.0), F.array()
    ).cast(f"struct<{_PREDICTION_SCHEMA}>")
    return texts.select(undetermined_row.alias("row")).select("row.*")


def _normalize_rows(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _count_ngrams_and_scripts(
    batches: Iterator[pa.RecordBatch], languages: pa.Array, bucket_bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero counts per language. ``cell`` indexes the n-gram buckets, followed by the scripts."""
    totals = defaultdict(lambda: np.zeros(2**bucket_bits + len(SCRIPTS)))
    for chunk in chunk_batches(batches):
        labels = pc.index_in(chunk["lang"], languages).to_numpy()
        for language_id in np.unique(labels).tolist():
            words = TextBatch.of(chunk["text"].filter(labels == language_id)).split(
                WHITESPACE
            )
            code_points = WordCodePoints(words.vocabulary)
            word_counts = np.bincount(words.codes)
            ngram_counts, script_counts = np.split(
                totals[language_id], [2**bucket_bits]
            )
            script_counts += word_counts @ code_points.letters_by_script()
            for word_ids, buckets in code_points.grams(bucket_bits):
                ngram_counts += np.bincount(
                    buckets, word_counts[word_ids], len(ngram_counts)
                )
    for language_id, counts in totals.items():
        cell_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "language": np.full(len(cell_ids), language_id),
                "cell": cell_ids,
                "n": counts[cell_ids],
            }
        )


def _predict_batch(
    texts: TextBatch, model: LanguageModel, penalty: int
) -> list[pa.Array]:
    words = texts.split(WHITESPACE)
    excluded_score = (
        -2 * penalty - round(_MAX_WORD_EVIDENCE * _QUANTIZATION_STEPS_PER_NAT) - 1
    )
    scores, n_letters = model.score_words(words.vocabulary, excluded_score)
    labels = viterbi_decode(scores.take(words.codes, axis=0), words.bounds, penalty)
    n_texts = len(words.bounds) - 1
    n_languages = len(model.languages)
    text_lang_keys = offsets_to_segment_ids(words.bounds) * n_languages + labels
    letter_counts = np.bincount(
        text_lang_keys, n_letters[words.codes], n_texts * n_languages
    ).reshape(n_texts, n_languages)
    names = pa.array([*model.languages, UNDETERMINED])
    has_letter = letter_counts.any(axis=1)
    predicted = names.take(
        np.where(has_letter, letter_counts.argmax(axis=1), n_languages)
    )
    return [
        predicted,
        _normalize_rows(letter_counts).max(axis=1),
        _build_spans(texts, words, text_lang_keys, has_letter, names[:-1]),
    ]


def _build_spans(
    texts: TextBatch,
    words: WordBatch,
    text_lang_keys: np.ndarray,
    has_letter: np.ndarray,
    names: pa.Array,
) -> pa.Array:
    """Build each text's language spans. ``text_lang_keys`` encodes each word's text and language as one integer."""
    span_offsets = run_offsets(text_lang_keys)
    valid_spans = np.flatnonzero(
        has_letter[text_lang_keys[span_offsets[:-1]] // len(names)]
    )
    text_ids, language_ids = np.divmod(
        text_lang_keys[span_offsets[valid_spans]], len(names)
    )
    continuation_bytes = np.flatnonzero(texts.data >> 6 == 0b10)
    byte_offsets = np.array(
        [
            texts.bounds[text_ids],
            words.byte_starts[span_offsets[valid_spans]],
            words.byte_ends[span_offsets[valid_spans + 1] - 1],
        ]
    )
    text_starts, starts, ends = byte_offsets - np.searchsorted(
        continuation_bytes, byte_offsets
    )
    columns = [starts - text_starts, ends - text_starts, names.take(language_ids)]
    spans = pa.StructArray.from_arrays(columns, ["start", "end", "lang"])
    return to_list_array(spans, np.searchsorted(text_ids, np.arange(len(texts.bounds))))

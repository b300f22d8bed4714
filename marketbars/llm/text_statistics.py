"""Per-document text statistics: word, character class and repetition counts."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from marketbars.llm.words import (
    WHITESPACE,
    TextBatch,
    WordBatch,
    count_per_segment,
    chunk_batches,
    is_duplicated,
    offsets_to_segment_ids,
)

REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"

_CHARACTER_CLASSES = {
    "n_symbols": SYMBOLS,
    "n_punctuation": "".join(
        char for char in string.punctuation if char not in SYMBOLS
    ),
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
}
_IGNORED_BYTES = WHITESPACE + bytes(range(0x80, 0xC0))
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
)


def compute_text_statistics(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with its statistics, which are all 0 for null or blank text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines`` counts
    non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts
    the words covered by any 8-gram that occurs more than once in the text, including its first occurrence.
    ``n_stutters`` counts the words that equal the previous word.
    """
    input_df = df.drop(*STATISTIC_COLUMNS)
    statistic_fields = [StructField(name, LongType()) for name in STATISTIC_COLUMNS]
    return input_df.mapInArrow(
        _compute_batch_statistics,
        StructType([*input_df.drop("text").schema, *statistic_fields]),
    )


def _compute_batch_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        texts = TextBatch.of(chunk["text"])
        words = texts.split(WHITESPACE)
        counts = [
            words.counts(),
            *_count_characters(texts),
            *_count_lines(texts, words),
            _count_repeated_words(words),
            _count_consecutive_repeats(words),
        ]
        passthrough = chunk.drop_columns("text")
        yield pa.record_batch(
            [*passthrough.columns, *counts],
            [*passthrough.column_names, *STATISTIC_COLUMNS],
        )


def _count_characters(texts: TextBatch) -> list[np.ndarray]:
    """Count code points in words, in total and per class. Whitespace and UTF-8 continuation bytes (class 0) are excluded."""
    class_by_byte = dict.fromkeys(_IGNORED_BYTES, 0)
    class_by_byte |= {
        byte: class_id
        for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), 2)
        for byte in characters.encode()
    }
    n_classes = len(_CHARACTER_CLASSES) + 2
    n_texts = len(texts.bounds) - 1
    bin_ids = np.repeat(np.arange(n_texts) * n_classes, np.diff(texts.bounds))
    bin_ids += texts.translated(
        bytes(class_by_byte.get(byte, 1) for byte in range(256))
    )
    class_counts = np.bincount(bin_ids, minlength=n_texts * n_classes).reshape(
        n_texts, n_classes
    )
    return [class_counts[:, 1:].sum(axis=1), *class_counts[:, 2:].T]


def _count_lines(texts: TextBatch, words: WordBatch) -> list[np.ndarray]:
    lines = texts.split(b"\n")
    has_words = np.searchsorted(words.byte_starts, lines.byte_ends) > np.searchsorted(
        words.byte_starts, lines.byte_starts
    )
    is_duplicate_line = has_words.copy()
    is_duplicate_line[
        np.unique(
            offsets_to_segment_ids(lines.bounds) * len(lines.vocabulary) + lines.codes,
            return_index=True,
        )[1]
    ] = False
    return [
        count_per_segment(has_words, lines.bounds),
        count_per_segment(is_duplicate_line, lines.bounds),
    ]


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    hashes, ngram_offsets = words.windows(REPEAT_WINDOW)
    text_ids = offsets_to_segment_ids(ngram_offsets)
    repeated_ngrams = np.flatnonzero(is_duplicated(hashes + text_ids.view(np.uint64)))
    ngram_starts = (
        repeated_ngrams + (words.bounds - ngram_offsets)[text_ids[repeated_ngrams]]
    )
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[ngram_starts + offset] = True
    return count_per_segment(is_covered, words.bounds)


def _count_consecutive_repeats(words: WordBatch) -> np.ndarray:
    equals_previous = np.zeros(len(words.codes) + 1, bool)
    equals_previous[1:-1] = words.codes[1:] == words.codes[:-1]
    equals_previous[words.bounds] = False
    return count_per_segment(equals_previous, words.bounds)

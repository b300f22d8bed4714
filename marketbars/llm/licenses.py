"""Detect license notices by exact phrase matching and by finding text blocks that contain most of a known notice.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so comment markers
and line breaks inside a notice are ignored. Notices are compared by their word bigrams.
Blocks are twice as long as the longest template and overlap by half, so every notice fits entirely in one block.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.containment import containment_join
from marketbars.llm.corpus import typed_literal, select_id_and_text
from marketbars.llm.license_templates import PHRASES, TEMPLATES
from marketbars.llm.words import (
    TextBatch,
    WordBatch,
    to_list_array,
    chunk_batches,
    run_offsets,
)
from marketbars.sources.workspace import stage

CONTAINMENT_THRESHOLD = 0.8

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SCAN_SCHEMA = (
    "doc_id bigint, n_words bigint, places array<struct<word: bigint, phrase: bigint>>,"
    " blocks array<struct<first_word: bigint, tokens: array<int>>>"
)


@dataclass(frozen=True)
class LicenseScan:
    """Results of a license scan.

    ``matches`` has ``doc_id, first_word, label, template, containment`` for each matching (block, template) pair.

    ``documents`` has one row per input row: ``doc_id, n_words``; ``n_base``, the number of phrase matches;
    ``first_word`` and ``last_word``, the start positions of the first and last phrase match; ``base_labels``, the
    labels from phrases; ``labels``, the labels from both phrases and templates; and ``score``, the highest
    containment of any template match, or 0 if there is none.
    """

    matches: DataFrame
    documents: DataFrame


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> LicenseScan:
    """Scan the full text of every document for license notices in a single pass.

    A null or empty text has no words, empty label strings and null phrase positions.
    Duplicate rows are each reported; rows that share a ``doc_id``, including null, share their template matches.
    Other columns are ignored. A template must have at least two words, and a phrase at least one.
    """
    template_entries = [
        {"label": label, "template": text}
        for label, texts in templates.items()
        for text in texts
    ]
    bigrams, offsets = _tokenize(
        [entry["template"] for entry in template_entries]
    ).windows(2)
    vocabulary, tokens = np.unique(bigrams, return_inverse=True)
    tokenized_phrases = _tokenize(list(phrases))
    if not tokenized_phrases.counts().all():
        raise ValueError("A phrase needs a word")
    scan_partition = partial(
        _scan,
        phrases=tokenized_phrases,
        vocabulary=vocabulary,
        stride=int(np.diff(offsets).max(initial=1)),
    )
    scanned = stage(
        select_id_and_text(documents).mapInArrow(scan_partition, _SCAN_SCHEMA),
        "license-blocks",
    )
    token_sets = [
        frozenset(tokens[start:end].tolist()) for start, end in pairwise(offsets)
    ]
    joined = containment_join(
        scanned.select("doc_id", F.inline("blocks")), token_sets, threshold
    )
    entry = typed_literal(
        template_entries, "array<struct<label: string, template: string>>"
    )[F.col("template")]
    matches = joined.withColumn("entry", entry).select(
        "doc_id", "first_word", "entry.*", "containment"
    )
    return LicenseScan(
        matches, _summarize_matches(scanned, matches, list(phrases.values()))
    )


def _summarize_matches(
    scanned: DataFrame, matches: DataFrame, phrase_labels: list[str]
) -> DataFrame:
    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    matches_by_doc = matches.groupBy(F.col("doc_id").alias("matched_id")).agg(
        F.collect_set("label").alias("matched"), F.max("containment").alias("score")
    )
    base_labels = F.transform(
        "places.phrase",
        lambda phrase_id: typed_literal(phrase_labels, "array<string>")[phrase_id],
    )
    return scanned.join(
        matches_by_doc, F.col("doc_id").eqNullSafe(F.col("matched_id")), "left"
    ).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        format_labels(base_labels).alias("base_labels"),
        format_labels(F.coalesce(F.concat(base_labels, "matched"), base_labels)).alias(
            "labels"
        ),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def _tokenize(texts: pa.Array | list[str]) -> WordBatch:
    column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
    return TextBatch.of(column).ascii_lower().split(_SEPARATORS)


def _scan(
    batches: Iterator[pa.RecordBatch],
    phrases: WordBatch,
    vocabulary: np.ndarray,
    stride: int,
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        words = _tokenize(chunk["text"])
        columns = [
            chunk["doc_id"],
            words.counts(),
            _find_phrase_positions(words, phrases),
            _blocks(words, vocabulary, stride),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_words", "places", "blocks"])


def _find_phrase_positions(words: WordBatch, phrases: WordBatch) -> pa.Array:
    phrase_codes = (
        pc.index_in(phrases.vocabulary, words.vocabulary)
        .fill_null(-1)
        .to_numpy()[phrases.codes]
    )
    matches = [np.empty((3, 0), np.int64)]
    for phrase_id, (start, end) in enumerate(pairwise(phrases.bounds)):
        positions = np.flatnonzero(words.codes == phrase_codes[start])
        text_ids = np.searchsorted(words.bounds, positions, "right") - 1
        is_match = positions + (end - start) <= words.bounds[text_ids + 1]
        for offset in range(1, end - start):
            is_match &= (
                words.codes.take(positions + offset, mode="clip")
                == phrase_codes[start + offset]
            )
        matches.append(
            np.array(
                [
                    text_ids,
                    positions - words.bounds[text_ids],
                    np.full(len(positions), phrase_id),
                ]
            )[:, is_match]
        )
    text_ids, word_positions, phrase_id = np.unique(np.hstack(matches), axis=1)
    offsets = np.searchsorted(text_ids, np.arange(len(words.bounds)))
    return to_list_array(
        pa.StructArray.from_arrays([word_positions, phrase_id], ["word", "phrase"]),
        offsets,
    )


def _blocks(words: WordBatch, vocabulary: np.ndarray, stride: int) -> pa.Array:
    """Split each text into overlapping blocks, keeping only template bigrams since no others affect containment."""
    bigrams, offsets = words.windows(2)
    tokens = pc.index_in(bigrams, pa.array(vocabulary)).fill_null(-1).to_numpy()
    positions = np.flatnonzero(tokens >= 0)
    text_starts = offsets[np.searchsorted(offsets, positions, "right") - 1]
    aligned_starts = positions - (positions - text_starts) % stride
    overlapping_starts = np.concatenate(
        [aligned_starts, np.maximum(aligned_starts - stride, text_starts)]
    )
    block_ids, token_ids = np.divmod(
        np.unique(overlapping_starts * len(vocabulary) + np.tile(tokens[positions], 2)),
        len(vocabulary),
    )
    block_offsets = run_offsets(block_ids)
    block_starts = block_ids[block_offsets[:-1]]
    first_words = (
        block_starts - offsets[np.searchsorted(offsets, block_starts, "right") - 1]
    )
    columns = [first_words, to_list_array(token_ids.astype(np.int32), block_offsets)]
    return to_list_array(
        pa.StructArray.from_arrays(columns, ["first_word", "tokens"]),
        np.searchsorted(block_starts, offsets),
    )

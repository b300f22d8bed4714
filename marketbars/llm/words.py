"""Tokenise batches of texts with vectorised array operations, avoiding per-word Python overhead."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

WHITESPACE = b" \t\n\v\f\r"
CHUNK_BYTES = 2 * 1024 * 1024

# 2^64 divided by the golden ratio: the standard Fibonacci hashing multiplier for 64-bit keys.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WordBatch:
    """The dictionary-encoded words of a batch of texts, in order; text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(
        self, length: int, whole_if_shorter: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hash of every n-gram of ``length`` words, and each text's offsets into the hashes."""
        word_counts = self.counts()
        vocabulary_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(False)), np.uint64
        )
        padded_starts = self.bounds[:-1] + np.arange(len(word_counts)) * length
        padded_hashes = np.zeros(
            len(self.codes) + (len(word_counts) + 1) * length, np.uint64
        )
        padded_hashes[concat_ranges(padded_starts, word_counts)] = vocabulary_hashes[
            self.codes
        ]
        ngram_hashes = padded_hashes[:-length].copy()
        for step in range(1, length):
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes += padded_hashes[step : step - length]
        ngram_counts = np.maximum(
            word_counts - length + 1, np.minimum(word_counts, int(whole_if_shorter))
        )
        return permute_hashes(
            ngram_hashes[concat_ranges(padded_starts, ngram_counts)]
        ), counts_to_offsets(ngram_counts)


@dataclass(frozen=True)
class TextBatch:
    """The concatenated UTF-8 bytes of a batch of texts; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Build a batch from an Arrow array, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, column.offset * 8
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def ascii_lower(self) -> TextBatch:
        return TextBatch(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds
        )

    def translated(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def split(self, separators: bytes) -> WordBatch:
        """Split the texts into maximal runs of non-separator bytes. Separators must be ASCII."""
        is_word_byte = self.translated(
            bytes(byte not in separators for byte in range(256))
        ).view(bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(ends - starts)),
            pa.py_buffer(np.compress(is_word_byte, self.data)),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        return WordBatch(
            encoded.indices.to_numpy(),
            encoded.dictionary,
            np.searchsorted(starts, self.bounds),
            starts,
            ends,
        )


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` of ``text``, to bound task memory."""
    for batch in filter(len, batches):
        for start, end in pairwise(
            run_offsets(TextBatch.of(batch["text"]).bounds[:-1] // chunk_bytes)
        ):
            yield batch.slice(start, end - start)


def permute_hashes(hashes: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a seeded bijective mixing function to 64-bit hashes."""
    mixed = (hashes ^ np.uint64(xxhash.xxh3_64_intdigest(b"", seed))) * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed * _HASH_MULTIPLIER


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for all ``i``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true elements of ``mask`` in each segment."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose value occurs more than once, including first occurrences."""
    order = np.argsort(values)
    sorted_values = values[order]
    pair_starts = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    mask = np.zeros(len(values), bool)
    mask[order[pair_starts]] = mask[order[pair_starts + 1]] = True
    return mask


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

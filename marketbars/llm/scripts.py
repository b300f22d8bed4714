"""Extract Unicode script counts and hashed character n-grams from a vocabulary."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from marketbars.llm.words import permute_hashes

# Unicode ranges as (first code point, script). Each range ends where the next one starts.
_SCRIPT_RANGES = (
    (0x0000, "Latin"),
    (0x0370, "Greek"),
    (0x0400, "Cyrillic"),
    (0x0530, "Armenian"),
    (0x0590, "Hebrew"),
    (0x0600, "Arabic"),
    (0x0900, "Devanagari"),
    (0x0980, "Bengali"),
    (0x0A00, "Gurmukhi"),
    (0x0A80, "Gujarati"),
    (0x0B00, "Oriya"),
    (0x0B80, "Tamil"),
    (0x0C00, "Telugu"),
    (0x0C80, "Kannada"),
    (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"),
    (0x0E00, "Thai"),
    (0x0E80, "Lao"),
    (0x0F00, "Tibetan"),
    (0x1000, "Myanmar"),
    (0x10A0, "Georgian"),
    (0x1100, "Hangul"),
    (0x1200, "Ethiopic"),
    (0x13A0, "Other"),
    (0x1780, "Khmer"),
    (0x1800, "Other"),
    (0x1E00, "Latin"),
    (0x1F00, "Greek"),
    (0x2000, "Other"),
    (0x3040, "Kana"),
    (0x3100, "Han"),
    (0xA000, "Other"),
    (0xAC00, "Hangul"),
    (0xD800, "Other"),
    (0x20000, "Han"),
)
SCRIPTS = tuple(dict.fromkeys(name for _, name in _SCRIPT_RANGES))
NGRAM_ORDERS = 4


class WordCodePoints:
    """Lowercased code points of distinct words. Anything but a letter or combining mark is a word boundary."""

    def __init__(self, vocabulary: pa.Array) -> None:
        joined_text = (
            b" ".join([b"", *vocabulary.to_numpy(False), b""])
            .decode(errors="replace")
            .lower()
        )
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32)
        alphabet = np.flatnonzero(np.bincount(code_points))
        categories = np.zeros(alphabet[-1] + 1, np.uint8)
        categories[alphabet] = [
            ord(unicodedata.category(chr(code_point))[0]) for code_point in alphabet
        ]
        self.n_words = len(vocabulary)
        self._word = np.cumsum(code_points == ord(" ")) - 1
        self._is_letter = categories[code_points] == ord("L")
        self._inside = self._is_letter | (categories[code_points] == ord("M"))
        self._points = (code_points * self._inside).astype(np.uint64)

    def letters_by_script(self) -> np.ndarray:
        """Return a matrix of letter counts with one row per word and one column per script."""
        range_starts, script_names = zip(*_SCRIPT_RANGES)
        range_indices = (
            np.searchsorted(
                range_starts, self._points[self._is_letter].astype(np.int64), "right"
            )
            - 1
        )
        flat_indices = (
            self._word[self._is_letter] * len(SCRIPTS)
            + np.array(list(map(SCRIPTS.index, script_names)))[range_indices]
        )
        return np.bincount(flat_indices, minlength=self.n_words * len(SCRIPTS)).reshape(
            self.n_words, len(SCRIPTS)
        )

    def grams(self, bucket_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and hash buckets per n-gram order. N-grams may start or end with a word boundary."""
        hashes = np.zeros(len(self._points) + 1, np.uint64)
        valid_mask = self._inside
        for order in range(1, NGRAM_ORDERS + 1):
            hashes = permute_hashes(hashes[:-1] + self._points[order - 1 :], order)
            if order == 2:
                valid_mask = self._inside[:-1] | self._inside[1:]
            elif order > 2:
                valid_mask = valid_mask[:-1] & self._inside[order - 2 : -1]
            starts = np.flatnonzero(valid_mask)
            yield self._word[starts], (
                hashes[starts] >> np.uint64(64 - bucket_bits)
            ).view(np.int64)

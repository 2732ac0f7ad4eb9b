"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from termloom.llm.batches import lengths_to_offsets, to_python


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


# Lookup tables marking word bytes, applied after ASCII lowercasing. All non-ASCII bytes count as word bytes.
NOT_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words stored as offsets into a shared buffer.

    :param data: the UTF-8 encoded texts with ASCII letters lowercased, each followed by a line feed.
    :param text_starts: the start offset of each text in `data`, followed by the length of `data`.
    :param starts: the start offset of each word in `data`.
    :param ends: the exclusive end offset of each word in `data`.
    :param bounds: the index of each text's first word, followed by the total word count.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> Words:
        """Tokenize texts into contiguous runs of `word_bytes`. Null texts produce no words."""
        encoded = to_python(texts.fill_null("").cast(pa.large_binary()))
        data = b"\n".join([*encoded, b""]).lower()
        text_starts = lengths_to_offsets([len(text) + 1 for text in encoded])
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data.translate(word_bytes), bool), prepend=False)
        )
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return _hash_strings(self.strings())

    def stem_hashes(self, prefix_lengths: Iterable[int]) -> np.ndarray:
        """Return one row per word: the full word's hash, then one hash per prefix length (in code points)."""
        words = self.strings().dictionary_encode()
        vocabulary = words.dictionary.cast(pa.large_string())
        forms = [
            vocabulary,
            *(
                pc.utf8_slice_codeunits(vocabulary, 0, length)
                for length in prefix_lengths
            ),
        ]
        return np.column_stack(
            [_hash_strings(form.cast(pa.large_binary())) for form in forms]
        )[words.indices.to_numpy()]

    def character_spans(
        self, text_idx: int, word_ranges: Iterable[tuple[int, int]]
    ) -> list[tuple[int, int]]:
        """Convert sorted, disjoint word ranges in one text to start and end code point offsets within that text."""
        first_word = self.bounds[text_idx]
        byte_offset = self.text_starts[text_idx]
        char_offset = 0
        offsets = []
        for start, end in word_ranges:
            for boundary in (
                self.starts[first_word + start],
                self.ends[first_word + end - 1],
            ):
                char_offset += len(self.data[byte_offset:boundary].decode())
                offsets.append(char_offset)
                byte_offset = boundary
        return list(zip(offsets[0::2], offsets[1::2]))


def _hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.dictionary_encode()
    dictionary_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python(encoded.dictionary)), np.uint64
    )
    return dictionary_hashes[encoded.indices.to_numpy()]


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine each window of `n` consecutive word hashes into an n-gram hash."""
    combined = np.zeros(max(len(word_hashes) - n + 1, 0), np.uint64)
    for offset in range(n):
        combined *= _GOLDEN
        combined += word_hashes[offset : offset + len(combined)]
    return permute_uint64(combined, n)


def permute_uint64(values: np.ndarray, seed: int) -> np.ndarray:
    """Map values through a pseudo-random permutation of the uint64 range. Each seed gives a different permutation."""
    values = (values + np.uint64(seed)) * _GOLDEN
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def merge_ranges(
    ranges: Iterable[tuple[int, int]], gap: int = 0
) -> list[tuple[int, int]]:
    """Sort half-open ranges and merge those that overlap or are at most `gap` apart."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1] + gap:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged

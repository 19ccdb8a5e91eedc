"""Vectorised word tokenization and n-gram hashing for a batch of texts."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strataledger.llm.arrays import (
    get_string_buffers,
    list_array,
    lengths_to_offsets,
    segment_sums,
    concat_ranges,
    mix64,
    string_array,
)

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Words:
    """Words split on ASCII whitespace and indexed consecutively across all texts in a batch.

    Text ``i`` has ``counts[i]`` words, starting at word index ``offsets[i]``.
    """

    def __init__(self, texts: pa.Array):
        self._data, text_starts = get_string_buffers(texts)
        self._inside = (self._data != 0x20) & (
            (self._data < 0x09) | (self._data > 0x0D)
        )
        padded = np.concatenate([[False], self._inside, [False]])
        prev_in_word = padded[:-1]
        next_in_word = padded[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[text_starts] = True
        self._starts = np.flatnonzero(is_boundary & next_in_word)
        self._lengths = np.flatnonzero(is_boundary & prev_in_word) - self._starts
        self.offsets = np.searchsorted(self._starts, text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self._starts)

    @cached_property
    def strings(self) -> pa.StringArray:
        """The words as an Arrow string array."""
        return string_array(lengths_to_offsets(self._lengths), self._data[self._inside])

    def joined(self, indices: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        """Join the words at ``indices`` with spaces, one string per segment of ``offsets``."""
        return pc.binary_join(list_array(offsets, self.strings.take(indices)), " ")

    def run_hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a 64-bit hash of each word n-gram, given its start index and length."""
        prefix_sums, inverse_powers = self._rolling
        return mix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    @cached_property
    def _rolling(self) -> tuple[np.ndarray, np.ndarray]:
        """Polynomial rolling hash prefix sums, and inverse powers that shift an n-gram to index 0."""
        powers, inverse_powers = (
            np.cumprod(np.full(len(self) + 1, base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self._word_hashes() * powers[:-1], out=prefix_sums[1:])
        return prefix_sums, inverse_powers

    def _word_hashes(self) -> np.ndarray:
        padded = np.concatenate([self._data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self._data), "<u8", padded, strides=(1,))

        def hash_chunks(
            byte_offsets: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            chunks = (
                uint64_view[byte_offsets]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(mix64(chunks) + remaining_bytes.view(np.uint64))

        hashes = hash_chunks(self._starts, self._lengths)
        long_word_idx = np.flatnonzero(self._lengths > 8)
        num_tail_chunks = (self._lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, num_tail_chunks)
        chunk_offsets = 8 * concat_ranges(1, num_tail_chunks)
        tail_hashes = hash_chunks(
            self._starts[word_idx] + chunk_offsets,
            self._lengths[word_idx] - chunk_offsets,
        )
        hashes[long_word_idx] += segment_sums(
            tail_hashes, lengths_to_offsets(num_tail_chunks)
        )
        return hashes

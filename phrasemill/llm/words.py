"""Tokenize a batch of texts and hash the words. Words are split on ASCII whitespace (space and U+0009 to U+000D)."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from phrasemill.llm.arrays import (
    binary_column,
    binary_parts,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from phrasemill.llm.tasks import CACHE_BLOCK_BYTES

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# Odd multipliers for the rolling hash. Different multipliers give independent hashes of the same spans.
HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``offsets[t]:offsets[t+1]``."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize a string column. Null values have no words."""
        data, text_offsets = binary_parts(texts)
        is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 4)
        is_boundary = np.ones(len(data) + 1, bool)
        np.not_equal(is_word_byte[1:], is_word_byte[:-1], out=is_boundary[1:-1])
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
        return cls(
            data,
            text_offsets,
            starts,
            np.flatnonzero(is_boundary[1:] & is_word_byte) + 1,
            np.searchsorted(starts, text_offsets),
        )

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> pa.StringArray:
        lengths = self.ends[indices] - self.starts[indices]
        return binary_column(
            self.data[concat_ranges(self.starts[indices], lengths)],
            lengths_to_offsets(lengths),
        ).view(pa.string())

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = ends - starts
            content = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(content + remaining.view(np.uint64) * HASH_MULTIPLIERS[1])

        def hash_words(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            hashes = hash_blocks(starts, ends)
            long_word_indices = np.flatnonzero(ends - starts > 8)
            extra_block_counts = (
                ends[long_word_indices] - starts[long_word_indices] - 1
            ) // 8
            word_indices = np.repeat(long_word_indices, extra_block_counts)
            np.add.at(
                hashes,
                word_indices,
                hash_blocks(
                    starts[word_indices] + 8 * concat_ranges(1, extra_block_counts),
                    ends[word_indices],
                ),
            )
            return hashes

        num_chunks = len(self.data) // CACHE_BLOCK_BYTES + 1
        starts = np.array_split(self.starts, num_chunks)
        ends = np.array_split(self.ends, num_chunks)
        return np.concatenate(list(map(hash_words, starts, ends)))


def span_hashes(
    word_hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    multiplier: int = HASH_MULTIPLIERS[0],
) -> np.ndarray:
    """Compute a position-independent 64-bit rolling hash of the words in each ``[start, end)`` span."""
    powers = np.full(len(word_hashes), multiplier, np.uint64).cumprod()
    inverse_powers = np.full(
        len(word_hashes), pow(multiplier, -1, 2**64), np.uint64
    ).cumprod()
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(word_hashes * powers, out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])

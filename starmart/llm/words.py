"""Vectorized tokenization and hashing of text batches, without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import (
    as_binaries,
    unpack_binary_array,
    sizes_to_offsets,
    concat_ranges,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, MIX_FIRST, MIX_SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A batch of texts split on ASCII whitespace, where word `i` is `data[starts[i]:ends[i]]`.

    Text `t` starts at byte `text_starts[t]` and contains words `offsets[t]` to `offsets[t + 1]` (exclusive).
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_starts = unpack_binary_array(texts)
        in_word = ~is_white_space(data)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[text_starts] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        word_bytes = self.data[~is_white_space(self.data)]
        return as_binaries(word_bytes, sizes_to_offsets(self.ends - self.starts)).view(
            pa.large_string()
        )

    def bytes_at(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        return windows[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        sizes = self.ends - self.starts
        word_hashes = (
            mix64(self.bytes_at(self.starts, sizes)) + sizes.view(np.uint64) * GOLDEN
        )
        long_word_indices = np.flatnonzero(sizes > 8)
        extra_chunks = (sizes[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, extra_chunks)
        chunks = self.bytes_at(
            self.starts[word_indices] + chunk_offsets,
            sizes[word_indices] - chunk_offsets,
        )
        np.add.at(
            word_hashes,
            word_indices,
            mix64(chunks + chunk_offsets.view(np.uint64) * GOLDEN),
        )
        return word_hashes


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are a space, tab, line feed, vertical tab, form feed or carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_FIRST
    values ^= values >> 27
    values *= MIX_SECOND
    values ^= values >> 31
    return values


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every window of `width` consecutive hashes by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * GOLDEN + hashes[step:])
        current_width += step
    return hashes


def shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `rolling_hashes` that do not cross a text boundary, in text order, and their per-text offsets."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return rolling_hashes(hashes, width)[
        concat_ranges(offsets[:-1], counts)
    ], sizes_to_offsets(counts)

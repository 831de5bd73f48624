"""Random-indexing word vectors (Kanerva, Kristoferson and Holst, 2000), pooled into per-text features.

Every slot has a fixed sparse random index vector. Its context vector is the sum of the index vectors of its
immediate neighbors across the corpus. Each word maps to two slots: one by its hash and one by its shape, which
lets rare words share a slot with similar words. The vector table has a fixed size regardless of corpus size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.arrays import sizes_to_row_indices, split_rows
from starmart.llm.tasks import tree_sum
from starmart.llm.words import Words, mix64

WORD_BITS, SHAPE_BITS = 14, 12
N_SLOTS = (1 << WORD_BITS) + (1 << SHAPE_BITS)
DIMENSIONS = 32
NON_ZEROS = 4
WORD_BATCH_SIZE = 8192
N_FEATURES = 2 * (2 * DIMENSIONS + 2) + 1


def build_word_vectors(texts: DataFrame) -> np.ndarray:
    """Build each slot's index vector and its normalized, centered context vector from the `text` column."""
    cells = _index_cells()

    def count_cooccurrences(blocks: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        counts = np.zeros(N_SLOTS * 2 * DIMENSIONS, np.int64)
        for block in blocks:
            words = Words.of(block["text"])
            bigram_starts = np.flatnonzero(
                np.diff(sizes_to_row_indices(words.counts)) == 0
            )
            for slots in word_slots(words):
                left = slots[bigram_starts]
                right = slots[bigram_starts + 1]
                for row_offsets, neighbors in (
                    (left * 2 * DIMENSIONS, right),
                    (right * 2 * DIMENSIONS, left),
                ):
                    for band_cells in cells:
                        np.add.at(counts, row_offsets + band_cells.take(neighbors), 1)
        yield _to_signed_counts(counts).ravel()

    sums = tree_sum(
        texts.select("text"),
        count_cooccurrences,
        N_SLOTS * DIMENSIONS,
        texts.rdd.getNumPartitions(),
    )
    context = sums.reshape(N_SLOTS, DIMENSIONS)
    index = _to_signed_counts(sum(np.eye(2 * DIMENSIONS, dtype=np.int8)[cells]))
    centered = np.where(
        context.any(axis=1, keepdims=True),
        _normalize_vectors(context) - _normalize_vectors(context.sum(axis=0)),
        0,
    )
    return np.hstack([_normalize_vectors(index), centered], dtype=np.float16)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return one feature row per text: the log word count, then three pooled features for each slot type.

    These are the direction of the mean vector; the norm of the mean index vector, which measures repetition;
    and the mean dot product of adjacent vectors. A text with no words gets all zeros.
    """
    words = Words.of(texts)
    vectors = vectors.astype(np.float32)
    features = np.zeros((2, len(texts), 2 * DIMENSIONS + 2), np.float32)
    for rows, slots in zip(features, word_slots(words), strict=True):
        for row, text_slots in zip(rows, split_rows(slots, words.offsets), strict=True):
            for start in range(0, len(text_slots), WORD_BATCH_SIZE):
                batch = vectors.take(
                    text_slots[start : start + WORD_BATCH_SIZE + 1], axis=0
                )
                row[:-2] += (
                    np.ones(min(len(batch), WORD_BATCH_SIZE), np.float32)
                    @ batch[:WORD_BATCH_SIZE]
                )
                row[-1] += np.vdot(batch[1:], batch[:-1])
    features /= np.maximum(words.counts, 1)[:, None]
    features[..., -2] = np.linalg.norm(features[..., :DIMENSIONS], axis=-1)
    features[..., :-2] /= np.maximum(features[..., -2:-1], 1e-3)
    return np.column_stack([np.log1p(words.counts, dtype=np.float32), *features])


def word_slots(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash slot and shape slot. A shape is the first byte's top three bits plus the last two bytes."""
    first_bytes = words.data[words.starts]
    last_bytes = words.data[words.ends - 1]
    shapes = (first_bytes >> 5).astype(np.uint64) << 16 | words.data[
        np.maximum(words.ends - 2, words.starts)
    ]
    shapes |= last_bytes.astype(np.uint64) << 8
    shape_slots = (mix64(shapes) >> (64 - SHAPE_BITS)).view(np.int64)
    return (words.hashes() >> (64 - WORD_BITS)).view(np.int64), shape_slots + (
        1 << WORD_BITS
    )


def _index_cells() -> np.ndarray:
    """Return the non-zero entries of all index vectors, each encoded as `2 * dimension`, plus one if negative."""
    band_size = 2 * DIMENSIONS // NON_ZEROS
    band_offsets = (
        mix64(np.arange(1, NON_ZEROS * N_SLOTS + 1, dtype=np.uint64)).reshape(
            NON_ZEROS, N_SLOTS
        )
        % band_size
    )
    return (
        band_offsets.astype(np.int64) + band_size * np.arange(NON_ZEROS)[:, None]
    ).astype(np.uint8)


def _to_signed_counts(cell_counts: np.ndarray) -> np.ndarray:
    counts = cell_counts.reshape(N_SLOTS, DIMENSIONS, 2)
    return counts[..., 0] - counts[..., 1]


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1)

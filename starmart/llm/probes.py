"""Candidate filtering for passage deduplication: select posting lists to probe and bound the overlap with a source.

A duplicate's source is in the posting list of the rarest shingle the two share. A shingle is therefore probed only
if it lies in a passage that could be a duplicate without sharing any rarer shingle. The fraction of distinct shingles
that the two passages share must also reach the threshold. Neither filter introduces false negatives.
"""

import numpy as np

from starmart.llm.arrays import distinct, sizes_to_offsets, find_run_starts
from starmart.llm.compact_windows import (
    EPSILON,
    max_passage_stops,
    min_passage_ends,
    find_previous_occurrences,
)
from starmart.llm.words import GOLDEN, mix64


def select_probes(
    shingles: np.ndarray,
    posting_list_ids: np.ndarray,
    frequencies: np.ndarray,
    is_uncovered: np.ndarray,
    min_length: int,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of the posting lists to probe and the minimum shingle overlap a source needs for each.

    Only duplicates that include an uncovered position are considered. `frequencies` holds each shingle's posting
    list size, or 0 if no earlier source remains to be tried. Frequencies in the same power-of-two bucket are
    treated as equally rare.
    """
    n_shingles = len(shingles)
    shared_positions = np.flatnonzero(frequencies)
    if (
        not len(shared_positions)
        or not is_uncovered[shared_positions[0] : shared_positions[-1] + 1].any()
    ):
        return shared_positions[:0], shared_positions[:0]
    positions = np.arange(n_shingles)
    prev_occurrences = find_previous_occurrences(shingles)
    buckets = np.frexp(frequencies)[1]
    distinct_per_window = (
        np.cumsum(
            np.bincount(
                np.maximum(prev_occurrences, positions - min_length) + 1,
                minlength=n_shingles,
            )
        )
        - positions
    )
    n_distinct = np.zeros(n_shingles, np.int64)
    min_ends = min_passage_ends(is_uncovered, min_length)
    for bucket in distinct(buckets[buckets > 0]):
        stops = max_passage_stops(
            buckets >= bucket, prev_occurrences, min_length, threshold
        )
        can_start = min_ends < stops
        if not can_start.any():
            break
        is_in_passage = np.maximum.accumulate(stops * can_start) > positions
        n_distinct[is_in_passage & (buckets == bucket)] = distinct_per_window[
            can_start
        ].min()
    probe_idx = np.flatnonzero(n_distinct)
    probe_idx = probe_idx[
        np.lexsort([n_distinct[probe_idx], posting_list_ids[probe_idx]])
    ]
    probe_idx = probe_idx[find_run_starts(posting_list_ids[probe_idx])]
    return posting_list_ids[probe_idx], np.ceil(
        threshold * n_distinct[probe_idx] - EPSILON
    ).astype(np.int64)


def max_shared_shingles(
    is_shared: np.ndarray, prev_occurrences: np.ndarray, threshold: float
) -> np.ndarray:
    """Return, per shared position, the maximum shingle overlap between a duplicate and a source passage containing that position."""
    max_stops = np.maximum.accumulate(
        max_passage_stops(is_shared, prev_occurrences, 1, threshold)
    )
    prefix_counts = sizes_to_offsets(is_shared)
    return (
        prefix_counts[max_stops]
        - prefix_counts[np.searchsorted(max_stops, np.arange(len(max_stops)), "right")]
    )


def compute_family_hash(shingles: np.ndarray, frequencies: np.ndarray) -> np.int64:
    """Return the min-hash of a source's more frequent shared shingles, which is the same for most variants of a text."""
    return (
        shingles[2 * frequencies >= np.sort(frequencies)[len(frequencies) // 2]]
        .min()
        .view(np.int64)
    )


def compute_pattern_hash(
    shingles: np.ndarray, is_shared: np.ndarray, prev_occurrences: np.ndarray
) -> np.int64:
    """Hash a source with its unshared shingles masked, since sources differing only in those match the same duplicates."""
    first, last = np.flatnonzero(is_shared)[[0, -1]]
    masked = np.where(
        is_shared, shingles, np.maximum(prev_occurrences - first, -1).view(np.uint64)
    )[first : last + 1]
    return (
        mix64(masked + np.arange(len(masked), dtype=np.uint64) * GOLDEN)
        .sum()
        .view(np.int64)
    )

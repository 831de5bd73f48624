"""Compact min-hash windows, their interval join, and verification of the resulting candidate passages.

Each node in the Cartesian tree of a text's hashes is a range minimum, and therefore the min-hash of every passage
in that range that contains it (Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale", SIGMOD 2023).
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from starmart.llm.arrays import (
    block_bounds,
    find_in_sorted,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
)
from starmart.llm.words import GOLDEN

PASSAGE_BATCH_SIZE = 2048
# Tolerance added to bounds so that rounding errors never prune a passage exactly at the threshold.
EPSILON = 1e-6


def build_compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group all passages of `length` hashes by min-hash and return each group's hash, first start and last start.

    The Cartesian trees of all texts are built together, top-down, until the ranges are too short for a passage.
    """
    # Pack the position into the low bits, scrambled so that a run of equal hashes yields a balanced tree.
    position_bits = len(hashes).bit_length()
    mask = np.uint64((1 << position_bits) - 1)
    golden_inverse = np.uint64(pow(int(GOLDEN), -1, 1 << 64))
    keys = np.arange(len(hashes) + 1, dtype=np.uint64) * GOLDEN & mask
    keys[:-1] |= hashes & ~mask

    nodes = [np.zeros((3, 0), np.int64)]
    bounds = np.column_stack([offsets[:-1], offsets[1:]])
    while len(bounds := bounds[bounds[:, 1] - bounds[:, 0] >= length]):
        lefts, rights = bounds.T
        pivots = (
            np.minimum.reduceat(keys, bounds.ravel())[::2] * golden_inverse & mask
        ).view(np.int64)
        nodes.append(
            [
                pivots,
                np.maximum(lefts, pivots - length + 1),
                np.minimum(pivots, rights - length),
            ]
        )
        bounds = np.column_stack([lefts, pivots, pivots + 1, rights]).reshape(-1, 2)

    windows = np.concatenate(nodes, axis=1)
    pivots, first_starts, last_starts = windows[:, np.argsort(windows[1])]
    run_starts = find_run_starts(
        hashes[pivots], np.searchsorted(offsets, pivots, "right")
    )
    return (
        hashes[pivots[run_starts]],
        first_starts[run_starts],
        np.maximum.reduceat(last_starts, run_starts),
    )


def has_min_overlap(min_count: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the closed intervals that contain a point covered by at least `min_count` intervals."""
    points = np.sort(starts)
    depths = np.searchsorted(points, points, "right") - np.searchsorted(
        np.sort(ends), points
    )
    prefix_counts = sizes_to_offsets(depths >= min_count)
    return (
        prefix_counts[np.searchsorted(points, ends, "right")]
        > prefix_counts[np.searchsorted(points, starts)]
    )


def find_verified_passages(
    query: np.ndarray, source: np.ndarray, min_length: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of passages in `query` that cover all its near-duplicates of `source` passages.

    A near-duplicate has at least `min_length` shingles. It must begin and end with source shingles, which
    excludes words that are only adjacent to a copy. It is compared as a whole with every source passage
    bounded by the same two shingles.
    """
    shared_positions, _ = find_in_sorted(np.sort(source), query)
    spans = []
    if (
        len(shared_positions)
        and shared_positions[-1] - shared_positions[0] + 1 >= min_length
    ):
        start = shared_positions[0]
        stop = shared_positions[-1] + 1
        is_exact_match = np.array_equal(
            query[start:stop],
            source[np.argmax(source == query[start]) :][: stop - start],
        )
        spans = (
            [(start, stop)]
            if is_exact_match
            else list(
                _find_longest_repeats(
                    query, source, shared_positions, min_length, threshold
                )
            )
        )
    return tuple(np.array(spans, np.int64).reshape(-1, 2).T)


def find_previous_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1 if there is none."""
    previous = np.full(len(values), -1)
    sorted_values = np.sort(values)
    if len(duplicates := np.flatnonzero(sorted_values[1:] == sorted_values[:-1])):
        order = np.argsort(values, kind="stable")
        previous[order[duplicates + 1]] = order[duplicates]
    return previous


def min_passage_ends(is_remaining: np.ndarray, min_length: int) -> np.ndarray:
    """For each start, return the inclusive end of the shortest passage containing an `is_remaining` position.

    Passages span at least `min_length` positions.
    """
    positions = np.arange(len(is_remaining))
    return np.maximum(
        positions + min_length - 1,
        np.minimum.accumulate(np.where(is_remaining, positions, len(positions))[::-1])[
            ::-1
        ],
    )


def max_passage_stops(
    is_shared: np.ndarray, previous: np.ndarray, min_length: int, threshold: float
) -> np.ndarray:
    """For each start, return a stop beyond which the shared fraction of distinct shingles is below `threshold`.

    Passages have at least `min_length` shingles and start with a shared one. A shingle that recurs within
    `min_length` positions is therefore new only to passages that start between the two occurrences, all of
    which contain it.
    """
    positions = np.arange(len(is_shared))
    gains = is_shared - threshold
    deltas, corrections = np.zeros((2, len(positions) + 1))
    deltas[1:] = gains * (is_shared | (previous < 0))
    if len(
        duplicates := np.flatnonzero(previous >= np.maximum(positions - min_length, 0))
    ):
        deltas[duplicates + 1] = 0
        corrections[previous[duplicates] + 1] = gains[duplicates]
        corrections[duplicates + 1] -= gains[duplicates]
        corrections = np.cumsum(corrections)
    prefix_sum = np.cumsum(deltas)
    suffix_max = np.maximum.accumulate(
        np.where(is_shared, prefix_sum[1:], -np.inf)[::-1]
    )
    stops = len(positions) - np.searchsorted(
        suffix_max, (prefix_sum - corrections)[:-1] - EPSILON * len(positions)
    )
    return np.where(is_shared, stops, positions)


def _overlap_prefix_sum(
    is_shared: np.ndarray, is_first: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a prefix sum with no net decrease over a passage sharing at least `threshold` of its distinct shingles."""
    return sizes_to_offsets(is_shared) - threshold * sizes_to_offsets(
        is_shared | is_first
    )


class _MatchBoundaries:
    """Position pairs where exact matches between two integer-encoded texts begin (`step` -1) or end (`step` 1)."""

    def __init__(self, query: np.ndarray, source: np.ndarray, step: int):
        base = len(query) + len(source) + 2
        query_keys, source_keys = (
            text * base
            + np.concatenate([[sentinel], text, [sentinel]])[1 + step :][: len(text)]
            for text, sentinel in ((query, base - 1), (source, base - 2))
        )
        self.order = np.argsort(source_keys, kind="stable")
        bounds = np.searchsorted(
            source_keys[self.order],
            [query * base, query_keys, query_keys + 1, (query + 1) * base],
        )
        self.low = bounds[0]
        self.continuing = bounds[1]
        self.n_continuing = bounds[2] - bounds[1]
        self.counts = bounds[3] - self.low - self.n_continuing
        self.places = np.flatnonzero(self.counts)

    def pairs(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair each query position with every source position that has the same shingle but a different neighbour."""
        query_positions = np.repeat(positions, self.counts[positions])
        ranks = concat_ranges(self.low[positions], self.counts[positions])
        return (
            query_positions,
            self.order[
                ranks
                + (ranks >= self.continuing[query_positions])
                * self.n_continuing[query_positions]
            ],
        )


def _find_longest_repeats(
    query: np.ndarray,
    source: np.ndarray,
    shared_positions: np.ndarray,
    min_length: int,
    threshold: float,
) -> Iterator[tuple[int, int]]:
    """Yield the longest near-duplicate span from each start, unless earlier results already cover it.

    Adding the same shingle to both passages never lowers their similarity, so only exact-match boundaries are checked.
    """
    is_shared = np.bincount(shared_positions, minlength=len(query)) > 0
    previous = find_previous_occurrences(query)
    can_start = (
        max_passage_stops(is_shared, previous, min_length, threshold)
        - np.arange(len(query))
        >= min_length
    )
    if not can_start.any():
        return
    vocabulary, shingle_ids = np.unique(
        np.concatenate([query, source]), return_inverse=True
    )
    query, source = shingle_ids[: len(query)], shingle_ids[len(query) :]
    match_starts = _MatchBoundaries(query, source, -1)
    match_ends = _MatchBoundaries(query, source, 1)
    source_previous = find_previous_occurrences(source)

    def find_longest_match_stop(
        start: int, source_start: int, candidate_ends: np.ndarray
    ) -> int:
        query_distinct = start + np.flatnonzero(
            previous[start : candidate_ends[0] + 1] < start
        )
        source_distinct = source_start + np.flatnonzero(
            source_previous[source_start:] < source_start
        )
        source_positions = np.full(len(vocabulary), len(source))
        source_positions[source[source_distinct]] = source_distinct
        match_positions = source_positions[query[query_distinct]]
        n_matched = sizes_to_offsets(match_positions < len(source))
        sorted_positions = np.sort(match_positions)
        for batch_start, batch_stop in pairwise(
            block_bounds(match_ends.counts[candidate_ends], PASSAGE_BATCH_SIZE)
        ):
            query_ends, source_ends = match_ends.pairs(
                candidate_ends[batch_start:batch_stop]
            )
            query_sizes = np.searchsorted(query_distinct, query_ends, "right")
            total_sizes = query_sizes + np.searchsorted(
                source_distinct, source_ends, "right"
            )
            max_overlap = np.minimum(
                n_matched[query_sizes],
                np.searchsorted(sorted_positions, source_ends, "right"),
            )
            for i in np.flatnonzero(
                (source_ends > source_start)
                & (max_overlap / (total_sizes - max_overlap) >= threshold)
            ):
                overlap = np.count_nonzero(
                    match_positions[: query_sizes[i]] <= source_ends[i]
                )
                if overlap / (total_sizes[i] - overlap) >= threshold:
                    return query_ends[i] + 1
        return 0

    # Source-only shingles between the last occurrence of a start shingle and the first occurrence of an end
    # shingle lower the similarity bound for that start and end.
    is_first = source_previous < 0
    n_source_only = sizes_to_offsets(
        is_first & (np.bincount(query, minlength=len(vocabulary))[source] == 0)
    )
    first_seen, last_seen = np.zeros((2, len(vocabulary)), np.int64)
    first_seen[source[is_first]] = np.flatnonzero(is_first)
    np.maximum.at(last_seen, source, np.arange(len(source)))
    prefix_sum = _overlap_prefix_sum(is_shared, previous < 0, threshold)
    starts = match_starts.places[can_start[match_starts.places]]
    suffix_max = np.maximum.accumulate(
        (prefix_sum[1:] - threshold * n_source_only[first_seen[query]])[
            match_ends.places
        ][::-1]
    )
    n_pruned_ends = np.searchsorted(
        suffix_max,
        prefix_sum[starts]
        - threshold * n_source_only[last_seen[query[starts]]]
        - EPSILON,
    )
    max_lengths = np.append(match_ends.places[::-1] + 1, 0)[n_pruned_ends] - starts

    is_covered = np.zeros(len(query), bool)
    for max_length, start in sorted(
        zip(max_lengths.tolist(), starts.tolist(), strict=True), reverse=True
    ):
        span = slice(start, start + max_length)
        if max_length < min_length or is_covered[span].all():
            continue
        is_new = previous[span] < start
        can_end = (match_ends.counts[span] > 0) & (
            np.cumsum(is_new * (is_shared[span] - threshold)) >= -EPSILON
        )
        can_end[: max(min_length - 1, np.argmin(is_covered[span]))] = False
        candidate_ends = start + np.flatnonzero(can_end)[::-1]
        for source_start in match_starts.pairs(np.array([start]))[1]:
            if not len(candidate_ends):
                break
            if stop := find_longest_match_stop(start, source_start, candidate_ends):
                is_covered[start:stop], candidate_ends = (
                    True,
                    candidate_ends[candidate_ends >= stop],
                )
                yield start, stop

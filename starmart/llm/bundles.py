"""Batched comparison of a query excerpt against many similar sources.

Two passages with `c` common shingles reach a Jaccard threshold `t` only if `(1 + t) * c` is at least `t` times the
sum of their sizes. That bound is a difference of two prefix sums, so a single matrix prunes nearly all sources
that would fail verification, with no false negatives.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np

from starmart.llm.arrays import (
    find_in_sorted,
    sizes_to_offsets,
    sizes_to_row_indices,
    concat_ranges,
    find_run_starts,
)
from starmart.llm.compact_windows import (
    EPSILON,
    find_verified_passages,
    max_passage_stops,
    min_passage_ends,
    find_previous_occurrences,
)

MAX_BATCH_CELLS = 1 << 16
# Sources to verify before re-filtering the rest against the uncovered positions. The value does not affect coverage.
VERIFY_BATCH_SIZE = 16


class SourceBundle:
    """An inverted index from shingles to the sources that contain them.

    Each entry holds the source's distinct shingle count through the first and before the last occurrence.
    """

    def __init__(self, sources: list[np.ndarray]):
        self.sources = sources
        self.size = len(sources)
        hashes = np.concatenate(sources)
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        source_indices = sizes_to_row_indices([len(source) for source in sources])[
            order
        ]
        run_starts = find_run_starts(hashes, source_indices)
        distinct_before = sizes_to_offsets(
            np.bincount(order[run_starts], minlength=len(order))
        )
        self.through_first = distinct_before[order[run_starts] + 1]
        self.before_last = distinct_before[
            order[np.append(run_starts[1:], len(order)) - 1]
        ]
        shingle_starts = find_run_starts(hashes[run_starts])
        self.shingles = hashes[run_starts[shingle_starts]]
        self.owners = source_indices[run_starts]
        self.keys = (
            sizes_to_row_indices(np.diff(shingle_starts, append=len(run_starts)))
            * self.size
            + self.owners
        )

    def repeats(
        self,
        query: np.ndarray,
        is_uncovered: np.ndarray,
        n_sources: int,
        min_length: int,
        threshold: float,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the index and `find_verified_passages` result for a subset of the first `n_sources` sources.

        Together, the passages cover every uncovered position that any of the `n_sources` would cover.
        """
        is_uncovered = is_uncovered.copy()
        remaining = range(n_sources)
        while remaining:
            batch = list(
                islice(
                    self.candidates(
                        query, is_uncovered, remaining, min_length, threshold
                    ),
                    VERIFY_BATCH_SIZE,
                )
            )
            for source_index in batch:
                starts, stops = find_verified_passages(
                    query, self.sources[source_index], min_length, threshold
                )
                is_uncovered[concat_ranges(starts, stops - starts)] = False
                yield source_index, starts, stops
            remaining = range(
                batch[-1] + 1 if len(batch) == VERIFY_BATCH_SIZE else n_sources,
                n_sources,
            )

    def candidates(
        self,
        query: np.ndarray,
        is_uncovered: np.ndarray,
        source_range: range,
        min_length: int,
        threshold: float,
    ) -> Iterator[int]:
        """Yield the sources in `source_range` that may match a passage of `query` with an uncovered position."""
        (positions, shingle_ids), min_ends = find_in_sorted(
            self.shingles, query
        ), min_passage_ends(is_uncovered, min_length)
        end_indices = np.searchsorted(positions, min_ends[positions])
        if not len(end_indices := end_indices[end_indices < len(positions)]):
            return
        previous = find_previous_occurrences(query)
        gains = 1 + threshold * (previous[positions, None] < 0)
        costs = threshold * np.cumsum(previous < 0)[positions, None]
        batch_size = MAX_BATCH_CELLS // len(positions) + 1
        for start in source_range[::batch_size]:
            through_first, before_last = self._places_of(
                shingle_ids, start, min(start + batch_size, source_range.stop)
            )
            scores = np.cumsum(np.isfinite(through_first) * gains, axis=0) - costs
            suffix_max = np.maximum.accumulate(
                (scores - threshold * through_first)[::-1]
            )[::-1]
            required_scores = (scores - threshold * before_last)[: len(end_indices)] - (
                1 + EPSILON * len(query)
            )
            for offset in np.flatnonzero(
                (suffix_max[end_indices] >= required_scores).any(axis=0)
            ).tolist():
                # The matrix counts every occurrence of a shingle, so its bound is loose for repetitive text.
                is_shared = (
                    np.bincount(
                        positions[np.isfinite(through_first[:, offset])],
                        minlength=len(query),
                    )
                    > 0
                )
                if (
                    min_ends
                    < max_passage_stops(is_shared, previous, min_length, threshold)
                ).any():
                    yield start + offset

    def _places_of(
        self, shingle_ids: np.ndarray, low: int, high: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return `through_first` and `before_last` as shingle-by-source matrices; missing entries are inf and -inf."""
        starts, stops = (
            np.searchsorted(self.keys, shingle_ids * self.size + bound)
            for bound in (low, high)
        )
        entries = concat_ranges(starts, stops - starts)
        shape = (len(shingle_ids), high - low)
        cells = (
            np.repeat(np.arange(len(shingle_ids)) * (high - low) - low, stops - starts)
            + self.owners[entries]
        )
        through_first = np.full(shape, np.inf)
        before_last = np.full(shape, -np.inf)
        through_first.ravel()[cells], before_last.ravel()[cells] = (
            self.through_first[entries],
            self.before_last[entries],
        )
        return through_first, before_last

"""T-occurrence search over the inverted index of one shard of sets (Li, Lu and Lu, ICDE 2008).

Near-duplicate texts share almost all their posting lists, so merging alone would skip none of them. A bitmap filter
therefore also prunes sets whose Hamming distance to the query's bitmap exceeds the allowed symmetric difference.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from heapq import heappop, heappush

import numpy as np

from starmart.llm.arrays import find_in_sorted, sizes_to_row_indices, find_run_starts

# Cost of probing a long list relative to merging a short one, taken from the paper.
PROBE_COST = 0.0085
ELEMENTS_PER_WORD = 4


class InvertedIndex:
    """Maps each element to the sorted ids of the sets containing it. Sets must be given in ascending size order."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(elements) for elements in sets])
        elements = np.concatenate(sets)
        order = np.argsort(elements, kind="stable")
        set_ids = sizes_to_row_indices(self.sizes)[order]
        run_starts = find_run_starts(elements[order])
        self.elements = elements[order[run_starts]]
        self.offsets = np.append(run_starts, len(order))
        self.holders = set_ids.tolist()
        self.postings = (
            sizes_to_row_indices(np.diff(self.offsets)) * len(sets) + set_ids
        )
        self.bitmaps = _build_bitmaps(
            elements, self.sizes, len(elements) // (len(sets) * ELEMENTS_PER_WORD) + 1
        )

    def similar(
        self,
        query: np.ndarray,
        threshold: Fraction,
        find_next_eligible: Callable[[int, int], int | None],
    ) -> Iterator[int]:
        """Yield the ids of sets whose Jaccard similarity to the query is at least `threshold`, in ascending order.

        `find_next_eligible(start, stop)` returns the first set id in that range that the caller still needs.
        It is called again after each result, and the posting lists skip ahead to the returned id.
        """
        size_bounds = [
            math.ceil(len(query) * threshold),
            math.floor(len(query) / threshold) + 1,
        ]
        start, stop = np.searchsorted(self.sizes, size_bounds).tolist()
        if (next_id := find_next_eligible(start, stop)) is None:
            return

        candidates = [*self._close_to(query, threshold, next_id, stop).tolist(), stop]

        def find_next_candidate(start: int) -> int | None:
            while (
                start is not None
                and (candidate := candidates[bisect_left(candidates, start)]) < stop
            ):
                if (start := find_next_eligible(candidate, stop)) == candidate:
                    return candidate
            return None

        def get_required_overlap(candidate: int) -> int:
            total_size = len(query) + int(self.sizes[candidate])
            return -(
                -total_size
                * threshold.numerator
                // (threshold.numerator + threshold.denominator)
            )

        if (next_id := find_next_candidate(next_id)) is None:
            return
        _, list_ids = find_in_sorted(self.elements, query)
        if len(list_ids) < (min_overlap := get_required_overlap(next_id)):
            return
        lengths = self.offsets[list_ids + 1] - self.offsets[list_ids]
        n_long = min(
            int(min_overlap / (PROBE_COST * math.log2(lengths.max()) + 1)),
            min_overlap - 1,
        )
        long_lists, short_lists = np.split(
            list_ids[np.argsort(-lengths, kind="stable")], [n_long]
        )
        min_short_hits = min_overlap - n_long
        long_keys = np.sort(long_lists) * len(self.sizes)

        heap, pending_cursors = [], zip(
            self.offsets[short_lists].tolist(),
            self.offsets[short_lists + 1].tolist(),
            strict=True,
        )
        while next_id is not None:
            for position, end in pending_cursors:
                if (
                    position := bisect_left(self.holders, next_id, position, end)
                ) < end:
                    heappush(heap, (self.holders[position], position, end))
            if len(heap) < min_short_hits:
                return
            candidate, pending_cursors = heap[0][0], []
            while heap and heap[0][0] == candidate:
                pending_cursors.append(heappop(heap)[1:])
            if len(pending_cursors) < min_short_hits:
                pending_cursors += [
                    heappop(heap)[1:]
                    for _ in range(min_short_hits - 1 - len(pending_cursors))
                ]
                next_id = find_next_candidate(heap[0][0])
                continue
            if find_next_candidate(candidate) == candidate:
                long_hits, _ = find_in_sorted(self.postings, long_keys + candidate)
                if len(pending_cursors) + len(long_hits) >= get_required_overlap(
                    candidate
                ):
                    yield candidate
            next_id = find_next_candidate(candidate + 1)

    def _close_to(
        self, query: np.ndarray, threshold: Fraction, start: int, stop: int
    ) -> np.ndarray:
        """Return the set ids in `[start, stop)` that pass the bitmap filter, which has no false negatives."""
        query_bitmap = _build_bitmaps(
            query, np.array([len(query)]), self.bitmaps.shape[1]
        )
        max_distances = np.ceil(
            (len(query) + self.sizes[start:stop])
            * float((1 - threshold) / (1 + threshold))
        )
        return start + np.flatnonzero(
            np.bitwise_count(self.bitmaps[start:stop] ^ query_bitmap).sum(axis=1)
            <= max_distances
        )


def _build_bitmaps(elements: np.ndarray, sizes: np.ndarray, n_words: int) -> np.ndarray:
    """Build one bitmap per set. Each element flips one bit, so shared elements cancel when two bitmaps are XORed."""
    bitmaps = np.zeros((len(sizes), n_words), np.uint64)
    bits = elements % (64 * n_words)
    np.bitwise_xor.at(
        bitmaps.ravel(),
        sizes_to_row_indices(sizes) * n_words + (bits >> 6),
        1 << (bits & 63).astype(np.uint64),
    )
    return bitmaps


def cluster_similar_sets(
    indexed_sets: Sequence[np.ndarray],
    probe_sets: Sequence[np.ndarray],
    threshold: Fraction,
) -> np.ndarray:
    """Return a cluster id for each indexed set (in ascending size order), followed by one for each probe set.

    Each indexed set is matched against those before it, and each probe set against all indexed sets. Sets already
    in the query's cluster are skipped, so near-duplicates cost one verified match per set rather than per pair.
    """
    index = InvertedIndex(indexed_sets)
    cluster_ids = np.arange(len(indexed_sets) + len(probe_sets))

    def merge_matching_clusters(query_id: int, query: np.ndarray) -> None:
        def find_next_outside_cluster(start: int, stop: int) -> int | None:
            in_other_cluster = (
                cluster_ids[start : min(stop, query_id)] != cluster_ids[query_id]
            )
            return (
                start + int(in_other_cluster.argmax())
                if in_other_cluster.any()
                else None
            )

        for match_id in index.similar(query, threshold, find_next_outside_cluster):
            cluster_ids[cluster_ids == cluster_ids[query_id]] = cluster_ids[match_id]

    for query_id, query in enumerate([*indexed_sets, *probe_sets]):
        merge_matching_clusters(query_id, query)
    return cluster_ids

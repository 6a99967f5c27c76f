"""T-occurrence search over the inverted lists of a bounded number of sets, using DivideSkip.

See Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches"
(2008).
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from pulsegrid.llm.arrays import (
    lengths_to_offsets,
    get_value_indices,
    offsets_to_row_indices,
    is_run_start,
)

# Cost of a binary search probe relative to merging, taken from the paper.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each term to a sorted posting list of the sets (ragged array rows) that contain it."""

    def __init__(self, terms: np.ndarray, offsets: np.ndarray):
        order = np.argsort(terms, kind="stable")
        is_first = is_run_start(terms[order])
        self._terms = terms[order[is_first]]
        self._n_sets = len(offsets) - 1
        self._offsets = np.append(np.flatnonzero(is_first), len(terms))
        self._members = offsets_to_row_indices(offsets)[order]
        # Flatten the posting lists into one sorted array so that many can be probed in one call.
        self._postings = (is_first.cumsum() - 1) * self._n_sets + self._members

    def search(
        self, terms: np.ndarray, min_count: int, eligible_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and match counts of eligible sets with at least `min_count` of the terms.

        `terms` must be distinct. A set missing from too many short posting lists cannot reach
        `min_count` through the long ones, so only the short lists are merged. The long lists are
        then probed for the resulting candidates.
        """
        term_ids = np.searchsorted(self._terms, terms)
        term_ids = term_ids[self._terms.take(term_ids, mode="clip") == terms]
        if len(term_ids) < min_count:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        lengths = self._offsets[term_ids + 1] - self._offsets[term_ids]
        n_long = min(
            min_count - 1, int(min_count / (_PROBE_COST * math.log2(lengths.max()) + 1))
        )
        long_lists, short_lists = np.split(term_ids[np.argsort(-lengths)], [n_long])

        indices, lengths = get_value_indices(self._offsets, short_lists)
        is_eligible = eligible_mask[self._members[indices]]
        set_ids = self._members[indices[is_eligible]].tolist()
        bounds = pairwise(
            lengths_to_offsets(is_eligible)[lengths_to_offsets(lengths)].tolist()
        )
        merged = merge_skip(
            [set_ids[start:stop] for start, stop in bounds if start < stop],
            min_count - n_long,
        )
        candidates, counts = np.array(list(merged), dtype=np.int64).reshape(-1, 2).T

        probes = np.sort(long_lists)[:, None] * self._n_sets + candidates
        hits = (
            self._postings.take(np.searchsorted(self._postings, probes), mode="clip")
            == probes
        )
        counts = counts + hits.sum(axis=0)
        return candidates[counts >= min_count], counts[counts >= min_count]


def merge_skip(
    lists: Sequence[Sequence[int]], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield (value, count) for values in at least `min_count` of the sorted, non-empty lists."""
    heap = [(values[0], list_index, 0) for list_index, values in enumerate(lists)]
    heapq.heapify(heap)
    while len(heap) >= min_count:
        value, popped = heap[0][0], []
        while heap and heap[0][0] == value:
            popped.append(heapq.heappop(heap))
        if len(popped) >= min_count:
            yield value, len(popped)
            target = value + 1
        else:
            # Skip to the `min_count`-th smallest list head, since no smaller value can qualify.
            popped += [heapq.heappop(heap) for _ in range(min_count - 1 - len(popped))]
            target = heap[0][0]
        for _, list_index, position in popped:
            position = bisect_left(lists[list_index], target, position)
            if position < len(lists[list_index]):
                heapq.heappush(
                    heap, (lists[list_index][position], list_index, position)
                )

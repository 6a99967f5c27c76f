"""A BM25 index that uses block-max WAND to retrieve every item meeting a score threshold.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). Blocks are
ranges of item ids, as in Dimopoulos, Nepomnyachiy and Suel (2013), so the upper bounds for a batch
of queries can be summed before any posting list is traversed.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd

from pulsegrid.llm.arrays import (
    lengths_to_offsets,
    get_value_indices,
    slice_by_weight,
    offsets_to_row_indices,
    is_run_start,
)

# Standard BM25 parameters for term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75
_ITEMS_PER_BLOCK = 16
_BOUNDS_PER_STEP = 2**20
# Bounds and scores are summed in different orders, so allow for rounding to avoid missing a match.
_SCORE_EPSILON = 1e-9


class CollectionStats(NamedTuple):
    """Item count, total length in terms, and document frequencies indexed by term hash."""

    n_items: int
    length: int
    n_holders: pd.Series


class Bm25Index:
    """A BM25 index whose items are the rows of a ragged array of term hashes.

    Scores are normalized to [0, 1] by each item's self-score, so one threshold works for both long
    and short items. When indexing part of a larger collection, pass its statistics as `collection`
    to get the same scores as a single index over all items.

    Attributes:
        terms: The distinct term hashes. Queries refer to terms by their position in this index.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        offsets: np.ndarray,
        collection: CollectionStats | None = None,
    ):
        self._n_items = len(offsets) - 1
        lengths = np.diff(offsets)
        # Sort the terms so that an item's weights are summed in the same order in any index.
        term_ids, terms = pd.factorize(hashes, sort=True)
        self.terms = pd.Index(terms)
        postings, term_freqs = np.unique(
            term_ids * self._n_items + offsets_to_row_indices(offsets),
            return_counts=True,
        )
        posting_terms, self._items = np.divmod(postings, max(self._n_items, 1))
        doc_freqs = np.bincount(posting_terms)
        self._offsets = lengths_to_offsets(doc_freqs)

        n_items, total_length = self._n_items, len(hashes)
        if collection is not None:
            n_items = collection.n_items
            total_length = collection.length
            doc_freqs = collection.n_holders.loc[self.terms].to_numpy()
        idf = np.log1p((n_items - doc_freqs + 0.5) / (doc_freqs + 0.5))
        relative_length = lengths[self._items] * n_items / max(total_length, 1)
        weights = (
            idf[posting_terms]
            * term_freqs
            / (term_freqs + _K1 * (1 - _B + _B * relative_length))
        )
        self._impacts = weights / np.bincount(self._items, weights)[self._items]

        self._n_blocks = self._n_items // _ITEMS_PER_BLOCK + 1
        blocks = self._items // _ITEMS_PER_BLOCK
        is_block_start = is_run_start(posting_terms * self._n_blocks + blocks)
        self._blocks = blocks[is_block_start]
        self._block_offsets = lengths_to_offsets(is_block_start)[self._offsets]
        self._block_maxima = np.maximum.reduceat(
            self._impacts, np.flatnonzero(is_block_start)
        )

    def search_all(
        self, terms: np.ndarray, offsets: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each (query, item, score) meeting the threshold. Queries are rows of distinct terms."""
        n_bounds = np.diff(
            lengths_to_offsets(np.diff(self._block_offsets)[terms])[offsets]
        )
        for batch in slice_by_weight(n_bounds + self._n_blocks, _BOUNDS_PER_STEP):
            batch_offsets = offsets[batch.start : batch.stop + 1]
            indices, lengths = get_value_indices(
                self._block_offsets, terms[batch_offsets[0] : batch_offsets[-1]]
            )
            query_block_keys = (
                np.repeat(
                    offsets_to_row_indices(batch_offsets) * self._n_blocks, lengths
                )
                + self._blocks[indices]
            )
            is_candidate = (
                np.bincount(query_block_keys, self._block_maxima[indices])
                >= threshold - _SCORE_EPSILON
            )
            for query in (
                np.unique(np.flatnonzero(is_candidate) // self._n_blocks) + batch.start
            ):
                matches = self.search(
                    terms[offsets[query] : offsets[query + 1]], threshold
                )
                yield from ((query, item, score) for item, score in matches)

    def search(
        self, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield each (item, score) meeting the threshold for a query of distinct terms."""
        cursors, threshold = [
            self._cursor(term) for term in terms
        ], threshold - _SCORE_EPSILON
        while True:
            cursors = sorted(
                (c for c in cursors if c.item is not None), key=attrgetter("item")
            )
            n_leading = _count_to_pivot(cursors, threshold)
            if not n_leading:
                return
            leading, pivot = cursors[:n_leading], cursors[n_leading - 1].item
            block = pivot // _ITEMS_PER_BLOCK
            if sum(cursor.block_maximum(block) for cursor in leading) < threshold:
                # No item can reach the threshold before the next block or the next cursor's item.
                next_items = [
                    cursor.item for cursor in cursors[n_leading : n_leading + 1]
                ]
                target = min([(block + 1) * _ITEMS_PER_BLOCK, *next_items])
            elif cursors[0].item < pivot:
                target = pivot
            else:
                if (
                    score := math.fsum(cursor.impact for cursor in leading)
                ) >= threshold:
                    yield pivot, min(score, 1.0)
                target = pivot + 1
            for cursor in leading:
                cursor.skip_to(target)

    def score(self, terms: np.ndarray, item: int) -> float:
        """Return the item's score for a query of distinct terms, without applying a threshold."""
        impacts = []
        for start, stop in zip(self._offsets[terms], self._offsets[terms + 1]):
            position = bisect_left(self._items, item, start, stop)
            if position < stop and self._items[position] == item:
                impacts.append(self._impacts[position])
        return min(math.fsum(impacts), 1.0)

    def _cursor(self, term: int) -> "_Cursor":
        postings = slice(*self._offsets[term : term + 2])
        blocks = slice(*self._block_offsets[term : term + 2])
        maxima = dict(
            zip(self._blocks[blocks].tolist(), self._block_maxima[blocks].tolist())
        )
        return _Cursor(self._items[postings].tolist(), self._impacts[postings], maxima)


class _Cursor:
    """A cursor over one term's posting list. `item` is None once the list is exhausted."""

    def __init__(
        self, items: list[int], impacts: np.ndarray, block_maxima: dict[int, float]
    ):
        self._items = items
        self._impacts = impacts
        self._block_maxima = block_maxima
        self._place = 0
        self.item = items[0]
        self.maximum = max(block_maxima.values())

    @property
    def impact(self) -> float:
        return float(self._impacts[self._place])

    def block_maximum(self, block: int) -> float:
        return self._block_maxima.get(block, 0.0)

    def skip_to(self, item: int) -> None:
        self._place = bisect_left(self._items, item, self._place)
        self.item = self._items[self._place] if self._place < len(self._items) else None


def _count_to_pivot(cursors: list[_Cursor], threshold: float) -> int:
    """Count the sorted cursors at or before the pivot, the first item that could qualify."""
    upper_bound = 0.0
    for count, cursor in enumerate(cursors, 1):
        upper_bound += cursor.maximum
        if upper_bound >= threshold and (
            count == len(cursors) or cursors[count].item > cursor.item
        ):
            return count
    return 0

"""T-occurrence search for Jaccard join tasks: find the indexed sets that share at least T values with a query.

DivideSkip and MergeSkip are from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate
String Searches", 2008. Near-duplicates give many values identical posting lists, so each distinct list is stored
once and weighted by the number of query values that map to it.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from heapq import heappop, heappush

import numpy as np

from tierflow.llm.tokens import concat_ranges, mix64

# Cost of a binary search probe relative to a heap step. It is low because a query's probes are vectorised.
_PROBE_COST = 0.002


class InvertedIndex:
    """Maps each value to the ids (positions in `sets`) of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[
            order
        ]
        self._values, starts, lengths = np.unique(
            values[order], return_index=True, return_counts=True
        )

        list_hashes = np.add.reduceat(
            mix64(set_ids.view(np.uint64) + np.uint64(1)), starts
        )
        _, distinct, self._list_of = np.unique(
            list_hashes, return_index=True, return_inverse=True
        )
        starts, self._lengths = starts[distinct], lengths[distinct]
        self._lists = [
            set_ids[start : start + length].tolist()
            for start, length in zip(starts, self._lengths)
        ]

        # Pack all posting lists into one sorted array, so that many can be probed at once.
        postings = set_ids[
            np.repeat(starts, self._lengths) + concat_ranges(self._lengths)
        ]
        self._postings = (
            np.repeat(np.arange(len(distinct)) << 32, self._lengths) | postings
        )

    def search(
        self, query: np.ndarray, min_overlap: int, id_range: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlap counts of the sets in `id_range` with at least `min_overlap` query values."""
        positions = np.searchsorted(self._values, query).clip(max=len(self._values) - 1)
        list_ids, weights = np.unique(
            self._list_of[positions[self._values[positions] == query]],
            return_counts=True,
        )
        longest_first = np.argsort(-self._lengths[list_ids])
        list_ids, weights = list_ids[longest_first], weights[longest_first]

        # The long lists alone cannot reach `min_overlap`, so every match appears in a short list.
        max_long_weight = min(
            min_overlap / (_PROBE_COST * math.log2(len(id_range) + 1) + 1),
            min_overlap - 1,
        )
        n_long = np.searchsorted(np.cumsum(weights), max_long_weight, "right")
        short_lists = [self._lists[list_id] for list_id in list_ids[n_long:].tolist()]
        merged = merge_skip(
            short_lists,
            weights[n_long:].tolist(),
            min_overlap - int(weights[:n_long].sum()),
            id_range,
        )
        candidates, overlaps = np.array(list(merged), np.int64).reshape(-1, 2).T

        probes = list_ids[:n_long, None] << 32 | candidates
        is_hit = (
            self._postings.take(self._postings.searchsorted(probes), mode="clip")
            == probes
        )
        overlaps = overlaps + weights[:n_long] @ is_hit
        return candidates[overlaps >= min_overlap], overlaps[overlaps >= min_overlap]


def merge_skip(
    lists: Sequence[list[int]], weights: Sequence[int], min_weight: int, id_range: range
) -> Iterator[tuple[int, int]]:
    """Merge sorted posting lists, yielding (id, total weight) for each id in `id_range` that reaches `min_weight`."""
    heap: list[tuple[int, int]] = []

    def skip_to(target_id: int, list_ids: Iterable[int]) -> None:
        for list_id in list_ids:
            postings = lists[list_id]
            pos = bisect_left(postings, target_id)
            if pos < len(postings) and postings[pos] < id_range.stop:
                heappush(heap, (postings[pos], list_id))

    skip_to(id_range.start, range(len(lists)))
    while heap:
        min_id = pivot = heap[0][0]
        popped, weight = [], 0
        while heap and (weight < min_weight or heap[0][0] == pivot):
            pivot, list_id = heappop(heap)
            popped.append(list_id)
            weight += weights[list_id]
        if weight < min_weight:
            return
        if pivot == min_id:
            yield pivot, weight
            pivot += 1
        # No remaining id below the pivot can reach `min_weight`.
        skip_to(pivot, popped)

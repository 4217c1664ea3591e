"""T-occurrence search with DivideSkip (Li, Lu and Lu, 2008): find ids that occur in enough posting lists.

Each posting list is sorted and weighted by the number of tokens that share exactly that list of ids.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from math import log2

# Coefficient from the paper that balances the cost of merging a list against the cost of probing it.
PROBE_COST = 0.0085

WeightedList = tuple[Sequence[int], int]


def divide_skip(
    posting_lists: Sequence[WeightedList],
    min_weight: int,
    required_weight: Callable[[int], int],
    next_eligible_id: Callable[[int], int] = lambda candidate: candidate,
) -> Iterator[int]:
    """Yield, in ascending order, each id whose total list weight reaches ``required_weight(id)``.

    ``min_weight`` must be a lower bound on ``required_weight``. The longest lists, with a combined
    weight below ``min_weight``, are excluded from the merge and probed only for ids that reach the
    remaining weight in the short lists. ``next_eligible_id`` lets the caller skip ids: it returns
    the first eligible id at or after the given one.
    """
    short_lists = sorted(posting_lists, key=lambda entry: len(entry[0]))
    if sum(weight for _, weight in short_lists) < min_weight:
        return
    max_long_weight = min(
        min_weight - 1, min_weight / (PROBE_COST * log2(len(short_lists[-1][0])) + 1)
    )
    long_lists, long_weight = [], 0
    while long_weight + short_lists[-1][1] <= max_long_weight:
        long_lists.append(short_lists.pop())
        long_weight += long_lists[-1][1]

    for candidate, weight in merge_skip(
        short_lists, min_weight - long_weight, next_eligible_id
    ):
        slack = weight + long_weight - required_weight(candidate)
        for ids, weight in reversed(long_lists):
            if slack < 0:
                break
            position = bisect_left(ids, candidate)
            if position == len(ids) or ids[position] != candidate:
                slack -= weight
        if slack >= 0:
            yield candidate


def merge_skip(
    posting_lists: Sequence[WeightedList],
    min_weight: int,
    next_eligible_id: Callable[[int], int],
) -> Iterator[tuple[int, int]]:
    """Merge the lists with a heap, yielding ``(id, weight)`` for eligible ids that reach ``min_weight``."""
    heap = [(ids[0], list_index) for list_index, (ids, _) in enumerate(posting_lists)]
    heapify(heap)
    while heap:
        candidate, popped, weight = heap[0][0], [], 0
        while heap and heap[0][0] == candidate:
            popped.append(heappop(heap)[1])
            weight += posting_lists[popped[-1]][1]
        if weight >= min_weight:
            if next_eligible_id(candidate) == candidate:
                yield candidate, weight
            target = next_eligible_id(candidate + 1)
        else:
            # Lists whose combined weight is below the threshold can all skip to the next id on the heap.
            while heap and weight + posting_lists[heap[0][1]][1] < min_weight:
                popped.append(heappop(heap)[1])
                weight += posting_lists[popped[-1]][1]
            if not heap:
                return
            target = next_eligible_id(heap[0][0])
        for list_index in popped:
            ids = posting_lists[list_index][0]
            if (position := bisect_left(ids, target)) < len(ids):
                heappush(heap, (ids[position], list_index))

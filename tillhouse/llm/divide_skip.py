"""In-memory T-occurrence search: find the ids that occur in at least T sorted posting lists.

Implements DivideSkip (Li, Lu and Lu, ICDE 2008). The lists are split into short and long ones. The short
lists are merged with a heap, skipping ids that cannot reach the threshold, and each remaining candidate
is looked up in the long lists by binary search.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from math import log2

# Cost of a binary search probe relative to merging, as measured in the paper.
_MU = 0.0085


def divide_skip(
    postings: Sequence[list[int]], threshold: int, candidates: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield (id, count) for each id in the sorted ``candidates`` that occurs in at least ``threshold`` lists.

    The caller may remove ids from ``candidates`` during iteration; the merge then skips them.
    """
    if len(postings) < threshold:
        return
    postings = sorted(postings, key=len)
    num_long = min(
        threshold - 1, int(threshold / (_MU * log2(len(postings[-1]) + 1) + 1))
    )
    short_lists = postings[: len(postings) - num_long]
    long_lists = postings[len(postings) - num_long :]
    for candidate, count in _merge_skip(short_lists, threshold - num_long, candidates):
        max_count = count + num_long
        for posting_list in long_lists:
            pos = bisect_left(posting_list, candidate)
            if pos == len(posting_list) or posting_list[pos] != candidate:
                max_count -= 1
                if max_count < threshold:
                    break
        else:
            yield candidate, max_count


def _merge_skip(
    postings: Sequence[list[int]], threshold: int, candidates: list[int]
) -> Iterator[tuple[int, int]]:
    heap, popped, target = [], range(len(postings)), 0
    while (candidate_pos := bisect_left(candidates, target)) < len(candidates):
        for index in popped:
            pos = bisect_left(postings[index], candidates[candidate_pos])
            if pos < len(postings[index]):
                heappush(heap, (postings[index][pos], index))
        if len(heap) < threshold:
            return
        # No id below the T-th smallest list head can reach the threshold T.
        min_id = heap[0][0]
        popped = [heappop(heap)[1] for _ in range(threshold - 1)]
        target = heap[0][0]
        if target == min_id:
            while heap and heap[0][0] == min_id:
                popped.append(heappop(heap)[1])
            if min_id in candidates:
                yield min_id, len(popped)
            target += 1

"""Find maximal repeats among byte strings aligned on a common anchor, using an enhanced suffix array.

Equal strings have their anchor at the same offset, so only suffixes that start in the same column
can match. The suffix array is therefore built in slices, one per column from right to left: a stable
sort by the column's byte induces each slice's order and longest common prefix (LCP) lengths from
those of the next. A stack-based scan traverses each slice's LCP interval tree (Abouelhoda,
Kurtz and Ohlebusch, 2004), and an interval is a maximal repeat if its preceding bytes differ.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Pads both ends of every string. Treated as unequal to every symbol, including itself.
_BOUNDARY_SENTINEL = 256


class Repeat(NamedTuple):
    """A match of ``length`` bytes starting at ``column`` in exactly these ``rows``, maximal in both directions."""

    column: int
    length: int
    rows: np.ndarray


def find_maximal_repeats(
    buckets: Sequence[int],
    start_columns: Sequence[int],
    strings: Sequence[bytes],
    min_length: int,
) -> Iterator[Repeat]:
    """Yield the maximal repeats within each bucket, last column first. String ``n`` starts at ``start_columns[n]``."""
    for column, order, lcp, preceding in _iter_suffix_columns(
        buckets, start_columns, strings
    ):
        meets_min_length = lcp >= min_length
        is_left_diverse = meets_min_length & (
            (preceding[1:] != preceding[:-1]) | (preceding[1:] == _BOUNDARY_SENTINEL)
        )
        if not is_left_diverse.any():
            continue
        # Only left-diverse subtrees with a depth of at least min_length need scanning.
        boundaries = np.concatenate(
            [[-1], np.flatnonzero(~meets_min_length), [len(lcp)]]
        )
        subtrees = np.unique(
            np.searchsorted(boundaries, np.flatnonzero(is_left_diverse))
        )
        for start, end in zip(
            (boundaries[subtrees - 1] + 1).tolist(), boundaries[subtrees].tolist()
        ):
            for length, first, last in find_left_diverse_intervals(
                lcp[start:end].tolist(), is_left_diverse[start:end].tolist()
            ):
                yield Repeat(column, length, order[start + first : start + last + 1])


def find_left_diverse_intervals(
    lcp: list[int], left_mismatches: list[bool]
) -> Iterator[tuple[int, int, int]]:
    """Yield each left-diverse LCP interval as (depth, first suffix, last suffix), in post-order.

    Entry ``n`` of each list compares suffixes ``n`` and ``n + 1``: their LCP length, and whether the preceding bytes differ.
    """
    stack, last_mismatch = [], -1
    for index, (depth, is_mismatch) in enumerate(
        zip([*lcp, 0], [*left_mismatches, False])
    ):
        first = index
        while stack and stack[-1][0] > depth:
            length, first = stack.pop()
            if last_mismatch >= first:
                yield length, first, index
        if depth > (stack[-1][0] if stack else 0):
            stack.append((depth, first))
        if is_mismatch:
            last_mismatch = index


def _iter_suffix_columns(
    buckets: Sequence[int], start_columns: Sequence[int], strings: Sequence[bytes]
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each column with its rows in suffix order, its LCP array and the byte preceding each suffix."""
    n_strings = len(strings)
    width = max(column + len(string) for column, string in zip(start_columns, strings))
    symbols = np.full((n_strings, width + 1), _BOUNDARY_SENTINEL, np.int16)
    for row, (column, string) in enumerate(zip(start_columns, strings)):
        symbols[row, column + 1 : column + 1 + len(string)] = np.frombuffer(
            string, np.uint8
        )
    symbols = np.ascontiguousarray(symbols.T)
    _, bucket_indices = np.unique(buckets, return_inverse=True)
    order = np.argsort(bucket_indices, kind="stable")
    bucket_offsets = (bucket_indices[order] * (_BOUNDARY_SENTINEL + 1)).astype(np.int32)
    lcp = np.zeros(n_strings, np.int32)

    current = symbols[width][order]
    for column in range(width - 1, -1, -1):
        ranks = np.argsort(bucket_offsets + current, kind="stable")
        order, current = order[ranks], current[ranks]
        matches_next = (np.diff(bucket_offsets + current) == 0) & (
            current[1:] != _BOUNDARY_SENTINEL
        )
        # The LCP of matching neighbours is one more than the minimum LCP between their previous ranks.
        lcp[:-1] = np.where(matches_next, np.minimum.reduceat(lcp, ranks)[:-1] + 1, 0)
        current = symbols[column][order]
        yield column, order, lcp[:-1], current

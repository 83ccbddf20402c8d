"""Collinear chaining of exact matches between two token sequences, and alignment of the resulting chains."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

# Penalty per token in the gap between two chained matches, in either sequence. A matched token scores 1.
GAP_COST = 0.1
# X-drop threshold: stop extending once the score falls this many edit penalties below the best score.
_DROP_EDITS = 8


class Match(NamedTuple):
    """An exact match of ``length`` tokens at ``start`` in a document and ``source_start`` in its source."""

    start: int
    source_start: int
    length: int


class Alignment(NamedTuple):
    """Two aligned token ranges and the alignment's edit count (insertions, deletions and substitutions)."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class PrefixMaxTree:
    """A Fenwick tree with O(log n) point updates and prefix-maximum queries."""

    def __init__(self, size: int, min_value: tuple):
        self._least = min_value
        self._tree = [min_value] * (size + 1)

    def offer(self, index: int, value: tuple) -> None:
        """Update the entry at the 1-based ``index`` if ``value`` is greater."""
        while index < len(self._tree):
            self._tree[index] = max(self._tree[index], value)
            index += index & -index

    def best(self, prefix_length: int) -> tuple:
        max_value = self._least
        while prefix_length:
            max_value = max(max_value, self._tree[prefix_length])
            prefix_length &= prefix_length - 1
        return max_value


def merge_matches(matches: Iterable[tuple[int, int, int]]) -> list[Match]:
    """Merge adjacent or overlapping matches on the same diagonal and return them sorted."""
    merged = []
    for diagonal, start, end in sorted(
        (source - start, start, start + length) for start, source, length in matches
    ):
        if merged and merged[-1][0] == diagonal and start <= merged[-1][2]:
            merged[-1][2] = max(merged[-1][2], end)
        else:
            merged.append([diagonal, start, end])
    return sorted(
        Match(start, start + diagonal, end - start) for diagonal, start, end in merged
    )


def build_chains(
    matches: Sequence[Match], gap_cost: float = GAP_COST
) -> Iterator[list[Match]]:
    """Partition sorted matches into collinear chains, yielding the highest-scoring chain first.

    The gap cost separates into one term per endpoint, so a single sweep over the document finds each match's
    best predecessor. Matches that have already ended are indexed in a Fenwick tree by source end position.
    """
    source_ends = sorted({match.source_start + match.length for match in matches})
    pending = sorted(
        ((match.start + match.length, index) for index, match in enumerate(matches)),
        reverse=True,
    )
    tree = PrefixMaxTree(len(source_ends), (0.0, -1))
    scores = []
    predecessors = []
    for start, source_start, length in matches:
        while pending[-1][0] <= start:
            end, index = pending.pop()
            source_end = matches[index].source_start + matches[index].length
            tree.offer(
                bisect_right(source_ends, source_end),
                (scores[index] + gap_cost * (end + source_end), index),
            )
        value, index = tree.best(bisect_right(source_ends, source_start))
        prefix_score = value - gap_cost * (start + source_start)
        scores.append(length + max(prefix_score, 0))
        predecessors.append(index if prefix_score > 0 else -1)

    visited = {-1}
    for index in sorted(range(len(matches)), key=lambda index: -scores[index]):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align_chain(
    tokens: list[int],
    source: list[int],
    chain: Iterable[tuple[int, int]],
    min_identity: float,
    max_gap: int,
) -> list[Alignment]:
    """Align two token sequences by seed-and-extend, using the start positions in ``chain`` as seeds.

    Each seed not yet covered by an alignment is extended in both directions. Adjacent alignments are merged
    across gaps of up to ``max_gap`` tokens. Edits are limited to ``1 - min_identity`` of either range's length.
    """
    penalty = 1 / max(1 - min_identity, 1e-9)
    reversed_seqs = (tokens[::-1], source[::-1])
    alignments = []
    for start, source_start in chain:
        if alignments and start < alignments[-1].end:
            continue
        left, source_left, left_edits = _extend(
            *reversed_seqs, len(tokens) - start, len(source) - source_start, penalty
        )
        right, source_right, right_edits = _extend(
            tokens, source, start, source_start, penalty
        )
        alignment = Alignment(
            start - left,
            start + right,
            source_start - source_left,
            source_start + source_right,
            left_edits + right_edits,
        )
        if alignments and (
            merged := _merge_alignments(alignments[-1], alignment, penalty, max_gap)
        ):
            alignments[-1] = merged
        else:
            alignments.append(alignment)
    return alignments


def _merge_alignments(
    first: Alignment, second: Alignment, penalty: float, max_gap: int
) -> Alignment | None:
    gaps = second.start - first.end, second.source_start - first.source_end
    merged = first._replace(
        end=second.end,
        source_end=second.source_end,
        edits=first.edits + max(gaps) + second.edits,
    )
    min_length = min(merged.end - merged.start, merged.source_end - merged.source_start)
    return (
        merged
        if min(gaps) >= 0
        and max(gaps) <= max_gap
        and merged.edits * penalty <= min_length
        else None
    )


def _extend(
    tokens: list[int], source: list[int], start: int, source_start: int, penalty: float
) -> tuple[int, int, int]:
    """Extend an alignment forwards and return the aligned length in each sequence and the edit count.

    For each edit count, track the furthest-reaching position on every diagonal that survives X-drop pruning.
    """
    best_score, best_extension = 0.0, (0, 0, 0)
    wavefront = {source_start - start: start}
    length = len(tokens)
    source_length = len(source)
    for edits in count():
        next_wavefront = {}
        for diagonal, pos in wavefront.items():
            limit = min(length, source_length - diagonal)
            while pos < limit and tokens[pos] == source[pos + diagonal]:
                pos += 1
            score = min(pos - start, pos + diagonal - source_start) - penalty * edits
            if pos > limit or score < best_score - _DROP_EDITS * penalty:
                continue
            if score > best_score:
                best_score = score
                best_extension = (pos - start, pos + diagonal - source_start, edits)
            for next_diagonal, next_pos in (
                (diagonal, pos + 1),
                (diagonal - 1, pos + 1),
                (diagonal + 1, pos),
            ):
                next_wavefront[next_diagonal] = max(
                    next_wavefront.get(next_diagonal, 0), next_pos
                )
        if not next_wavefront:
            return best_extension
        wavefront = next_wavefront

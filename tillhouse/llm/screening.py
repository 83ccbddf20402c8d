"""Prefilter a document's shared seeds to those worth searching, before any other document is fetched."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa

from tillhouse.llm.regions import iter_batch_slices
from tillhouse.llm.seeding import SEEDS_PER_CELL, find_equal_runs, expand_ranges

if TYPE_CHECKING:
    from tillhouse.llm.passages import PassageSearchConfig


def sought_runs(
    batch: pa.RecordBatch, search: PassageSearchConfig
) -> Iterator[np.ndarray]:
    """Yield the columns of the runs that contain a query seed, followed by the ``seeks`` and ``continues`` bitmasks.

    Each ``doc`` has ``n_words``, ``runs`` (five integers each), a ``seeded`` position mask, and the spans that are
    already aligned: its ``own`` matches, and those that are the source for a later document (``lent``).
    """
    for batch_slice in iter_batch_slices(batch["n_words"].to_numpy()):
        docs = batch[batch_slice]
        sizes = docs["n_words"].to_numpy()
        ends = np.cumsum(sizes + 1) - 1
        is_seeded = np.frombuffer(b"\1".join([*docs["seeded"].to_pylist(), b""]), bool)
        runs = docs["runs"].flatten().to_numpy().reshape(-1, 5).T
        doc_idx = docs["runs"].value_parent_indices()
        (starts, lengths, sources, source_positions, _), doc_idx = (
            runs,
            doc_idx.to_numpy()[::5],
        )
        doc_numbers = docs["doc"].to_numpy()[doc_idx]
        starts = (ends - sizes)[doc_idx] + starts
        run_idx, seeds = expand_ranges(starts, lengths)

        intact, (is_query, is_continuation) = ~is_seeded, np.zeros(
            (2, len(is_seeded)), bool
        )
        intact[seeds], intact[np.subtract.outer(ends, np.arange(search.seed_words))] = (
            True,
            False,
        )
        in_own_span, in_source_span = (
            _within_spans_mask(docs[name], ends - sizes, len(is_seeded), search)[seeds]
            for name in ("own", "lent")
        )
        is_query[seeds] = ~in_own_span & (
            (sources != doc_numbers)[run_idx] | ~in_source_span
        )
        is_query &= candidate_seed_mask(intact, ends - sizes, ends, search)

        query_positions = np.flatnonzero(is_query)
        group_starts, counts = find_equal_runs(
            query_positions - np.arange(len(query_positions))
        )
        is_continuation[query_positions] = (
            query_positions - query_positions[group_starts].repeat(counts)
        ) % search.min_words != 0
        query_bits = (
            is_query[seeds]
            << ((source_positions - starts)[run_idx] + seeds) % SEEDS_PER_CELL
        )
        masks = [
            np.add.reduceat(bits, lengths.cumsum() - lengths)
            for bits in (query_bits, query_bits * is_continuation[seeds])
        ]
        yield np.vstack([doc_numbers, runs, masks]).compress(masks[0], axis=1)


def candidate_seed_mask(
    intact: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    search: PassageSearchConfig,
) -> np.ndarray:
    """Return a mask of the seeds that could be in a passage if a single source had every potentially ``intact`` seed.

    Texts span ``starts`` to ``ends``, separated by one position. An exact match cannot cover a non-intact seed, so a
    passage extends furthest by greedily deferring each edit to the last word of the next non-intact seed.
    """
    seed_words = search.seed_words
    edit_rate = search.edit_rate
    run_starts, run_ends = (
        np.flatnonzero(np.diff(intact, prepend=False, append=False)).reshape(-1, 2).T
    )
    run_idx, positions = expand_ranges(run_starts, run_ends - run_starts)
    forward, backward = np.zeros((2, len(intact) + 1), "i4")
    forward[positions], backward[positions + seed_words] = (
        run_ends[run_idx] - positions,
        positions - run_starts[run_idx] + 1,
    )

    text_idx = ends.searchsorted(run_starts)
    edits = np.arange(ceil(search.reach / seed_words) + 1)
    (left_bounds, right_bounds), starts, ends = (
        np.empty((2, len(edits), len(run_starts)), "i4"),
        starts[text_idx],
        ends[text_idx],
    )
    left_bounds[0], right_bounds[0] = run_starts, run_ends + seed_words - 1
    for num_edits in edits[:-1]:
        left_bounds[num_edits + 1] = np.maximum(
            left_bounds[num_edits] - seed_words - backward[left_bounds[num_edits] - 1],
            starts,
        )
        right_bounds[num_edits + 1] = np.minimum(
            right_bounds[num_edits] + seed_words + forward[right_bounds[num_edits] + 1],
            ends,
        )

    # A minimum-length passage allows this many edits; each additional edit requires a longer passage.
    edit_budget = int(search.most_edits(search.min_words))
    is_feasible = (
        right_bounds[: edit_budget + 1] - left_bounds[edit_budget::-1]
        >= search.min_words
    ).any(axis=0)
    left_slack, right_slack = (
        edit_rate * extension - edits[:, None]
        for extension in (run_starts - left_bounds, right_bounds - run_starts)
    )
    max_right_slack = np.maximum.accumulate(right_slack[::-1])[::-1]
    is_feasible |= (
        left_slack + max_right_slack[np.maximum(edit_budget + 1 - edits, 0)] >= 0
    ).any(axis=0)
    is_candidate = np.zeros(len(intact), bool)
    is_candidate[positions] = is_feasible[run_idx]
    return is_candidate


def _within_spans_mask(
    spans: pa.ListArray, offsets: np.ndarray, size: int, search: PassageSearchConfig
) -> np.ndarray:
    """Return a mask of the seeds that are fully contained in a span of their text."""
    starts, ends = (bounds.to_numpy() for bounds in spans.flatten().flatten())
    offsets = offsets.repeat(spans.value_lengths().fill_null(0).to_numpy())
    in_span = np.zeros(size, bool)
    in_span[
        expand_ranges(
            offsets + starts, np.maximum(ends - starts - search.seed_words + 1, 0)
        )[1]
    ] = True
    return in_span
